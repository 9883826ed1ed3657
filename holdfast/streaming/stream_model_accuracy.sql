WITH windowed AS (
    SELECT *, date_trunc('week', make_timestamp(epoch_us(scored_at))::DATE)::DATE - unnest([0, 7, 14, 21]) AS window_start
    FROM (SELECT DISTINCT * FROM score_log WHERE prediction IN (0, 1) AND churned IN (0, 1))
), counted AS (
    SELECT model_name, window_start,
           count(*) FILTER (prediction = 1 AND churned = 1) AS tp,
           count(*) FILTER (prediction = 1 AND churned = 0) AS fp,
           count(*) FILTER (prediction = 0 AND churned = 1) AS fn,
           count(*) FILTER (prediction = 0 AND churned = 0) AS tn
    FROM windowed
    GROUP BY ALL
)
SELECT model_name, window_start, tp + fp + fn + tn AS n_rows, tp + fn AS n_churned, tp + fp AS n_flagged,
       (tp + tn) / n_rows AS accuracy,
       (coalesce((tp + fn) * 2 * tp / nullif(2 * tp + fp + fn, 0), 0)
        + coalesce((tn + fp) * 2 * tn / nullif(2 * tn + fp + fn, 0), 0)) / nullif(tp + fp + fn + tn, 0) AS f1
FROM counted
