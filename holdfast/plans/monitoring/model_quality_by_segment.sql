WITH placed AS (
    SELECT s.*,
           unnest(['category', 'device', 'gender', 'is_member', 'month']) AS dimension,
           unnest([category, device, gender, is_member::VARCHAR,
                   strftime(make_timestamp(epoch_us(scored_at)), '%Y-%m')]) AS segment
    FROM {{judged_scores}} s LEFT JOIN customer_records USING (customer_id)
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name, dimension, segment ORDER BY score)
              + (count(*) OVER (PARTITION BY model_name, dimension, segment, score) - 1) / 2 AS mid_rank
    FROM placed
)
SELECT model_name, dimension, segment, count(*) AS n_rows, avg(churned) AS churn_rate, avg(score) AS mean_score,
       (sum(mid_rank) FILTER (churned = 1) - sum(churned) * (sum(churned) + 1) / 2)
           / nullif(sum(churned) * sum(1 - churned), 0) AS auc,
       avg((prediction = churned)::INTEGER) FILTER (prediction IN (0, 1)) AS accuracy
FROM ranked
GROUP BY ALL
