SELECT day, intent, count(*) AS n FROM label_rows WHERE intent IS NOT NULL GROUP BY ALL
