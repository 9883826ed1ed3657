WITH bands AS (
    SELECT model_name, least(floor(10 * score), 9)::INTEGER AS band, count(*) AS n_rows, avg(score) AS mean_score,
           avg(churned) AS churn_rate, avg((score - churned) ^ 2) AS brier
    FROM {{judged_scores}}
    WHERE score BETWEEN 0 AND 1
    GROUP BY ALL
)
SELECT *, sum(abs(mean_score - churn_rate) * n_rows) OVER model / sum(n_rows) OVER model AS calibration_error
FROM bands
WINDOW model AS (PARTITION BY model_name)
