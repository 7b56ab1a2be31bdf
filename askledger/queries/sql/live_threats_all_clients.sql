WITH logs AS (FROM live_logs)
SELECT day, sum(COLUMNS(['dangerous', 'harassment', 'hate_speech', 'sexually_explicit', 'csam'])::INT)::BIGINT
FROM {{typed_inspections}}
GROUP BY day
ORDER BY day
