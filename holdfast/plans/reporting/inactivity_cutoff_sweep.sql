SELECT cutoff::INTEGER AS cutoff,
       count(*) FILTER (days > cutoff) AS n_targeted,
       count(*) FILTER (days > cutoff AND churned = 1) AS n_churned,
       avg(churned) FILTER (days > cutoff) AS churn_rate,
       n_churned / nullif(sum(churned), 0) AS recall,
       avg(churned) FILTER (days <= cutoff) AS rest_rate
FROM range(365) AS cutoffs(cutoff)
LEFT JOIN (
    SELECT days_since_last_purchase AS days, churned FROM customer_records WHERE days IS NOT NULL AND churned IN (0, 1)
) ON true
GROUP BY cutoff
