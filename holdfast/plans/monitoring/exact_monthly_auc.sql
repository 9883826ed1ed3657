-- The exact areas that the monthly estimates approximate.
WITH scores AS (SELECT *, date_trunc('month', make_timestamp(epoch_us(scored_at))::DATE)::DATE AS month FROM {{judged_scores}}),
covered AS (
    SELECT m.model_name, m.month AS month_start, to_date, score, churned
    FROM (SELECT DISTINCT model_name, month, unnest([false, true]) AS to_date FROM scores) m
    JOIN scores s ON s.model_name = m.model_name AND s.month <= m.month
                 AND s.month >= CASE WHEN to_date THEN date_trunc('year', m.month) ELSE m.month END
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name, month_start, to_date ORDER BY score)
              + (count(*) OVER (PARTITION BY model_name, month_start, to_date, score) - 1) / 2 AS mid_rank
    FROM covered
)
SELECT model_name, month_start, to_date, count(*) AS n_rows,
       (sum(mid_rank) FILTER (churned = 1) - sum(churned) * (sum(churned) + 1) / 2)
           / nullif(sum(churned) * sum(1 - churned), 0) AS auc
FROM ranked
GROUP BY ALL
