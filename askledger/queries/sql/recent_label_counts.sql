SELECT day, count(*) AS classified_rows FROM label_rows GROUP BY ALL ORDER BY day DESC LIMIT 10
