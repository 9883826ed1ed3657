WITH points AS (
    SELECT DISTINCT model_name, score AS threshold,
           (sum(churned) OVER called)::BIGINT AS tp, (sum(1 - churned) OVER called)::BIGINT AS fp,
           sum(churned) OVER model AS p, sum(1 - churned) OVER model AS n
    FROM {{judged_scores}}
    WINDOW model AS (PARTITION BY model_name), called AS (PARTITION BY model_name ORDER BY score DESC)
)
SELECT model_name, threshold, tp, fp, tp / nullif(p, 0) AS recall, fp / nullif(n, 0) AS false_positive_rate,
       tp / (tp + fp) AS churn_precision, 2 * tp / (tp + fp + p) AS churn_f1,
       row_number() OVER (PARTITION BY model_name ORDER BY churn_f1 DESC, threshold DESC) = 1 AS is_best
FROM points
