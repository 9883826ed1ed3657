SELECT model_name,
       count(*) FILTER (prediction = 1 AND churned = 1) AS tp,
       count(*) FILTER (prediction = 1 AND churned = 0) AS fp,
       count(*) FILTER (prediction = 0 AND churned = 1) AS fn,
       count(*) FILTER (prediction = 0 AND churned = 0) AS tn,
       (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy,
       (coalesce((tp + fn) * 2 * tp / nullif(2 * tp + fp + fn, 0), 0)
        + coalesce((tn + fp) * 2 * tn / nullif(2 * tn + fp + fn, 0), 0)) / nullif(tp + fp + fn + tn, 0) AS f1
FROM (SELECT DISTINCT * FROM score_log)
GROUP BY model_name
