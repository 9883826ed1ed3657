-- The area from the rank sum of the churned rows, as in the Mann-Whitney test.
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY score)
              + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS mid_rank
    FROM {{judged_scores}}
)
SELECT model_name, count(*) FILTER (churned = 1) AS n_churned, count(*) FILTER (churned = 0) AS n_retained,
       (sum(mid_rank) FILTER (churned = 1) - sum(churned) * (sum(churned) + 1) / 2)
           / nullif(sum(churned) * sum(1 - churned), 0) AS auc
FROM (SELECT DISTINCT model_name FROM score_log) LEFT JOIN ranked USING (model_name)
GROUP BY model_name
