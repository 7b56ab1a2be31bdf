SELECT day, topic, count(*) AS n FROM label_rows WHERE topic IS NOT NULL GROUP BY ALL
