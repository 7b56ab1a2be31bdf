SELECT day, sum(COLUMNS(['dangerous', 'harassment', 'hate_speech', 'sexually_explicit', 'csam'])::INT)::BIGINT
FROM {{user_inspections}}
GROUP BY day
