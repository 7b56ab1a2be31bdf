WITH hours AS (
  SELECT isodow(timestamp) AS weekday_order, dayname(timestamp) AS weekday, 'h' || hour(timestamp) AS cell
  FROM {{typed_calls}}
  WHERE is_query
)
SELECT * FROM hours PIVOT (
  count(*) FOR cell IN (
    'h0', 'h1', 'h2', 'h3', 'h4', 'h5', 'h6', 'h7', 'h8', 'h9', 'h10', 'h11',
    'h12', 'h13', 'h14', 'h15', 'h16', 'h17', 'h18', 'h19', 'h20', 'h21', 'h22', 'h23'
  )
)
ORDER BY weekday_order
