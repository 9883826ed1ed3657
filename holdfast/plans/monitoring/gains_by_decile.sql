WITH placed AS (
    SELECT *, avg(churned) OVER model AS rate, sum(churned) OVER model AS all_churned,
           1 + 10 * (row_number() OVER (model ORDER BY score DESC, score_id) - 1) // count(*) OVER model AS decile
    FROM {{judged_scores}}
    WINDOW model AS (PARTITION BY model_name)
)
SELECT model_name, decile::INTEGER AS decile, count(*) AS n_rows, sum(churned)::BIGINT AS n_churned,
       min(score) AS min_score, avg(churned) / nullif(rate, 0) AS lift,
       sum(sum(churned)) OVER (PARTITION BY model_name ORDER BY decile) / nullif(all_churned, 0) AS captured
FROM placed
GROUP BY model_name, decile, rate, all_churned
