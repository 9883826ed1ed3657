SELECT decile, count(*) AS total, min(engagement_score) AS min_score, max(engagement_score) AS max_score,
       avg(churned) AS churn_rate, avg(purchase_amount) AS avg_purchase
FROM (
    SELECT *, (1 + 10 * (row_number() OVER (ORDER BY engagement_score, customer_id) - 1) // count(*) OVER ())::INTEGER AS decile
    FROM {{engineer_features}}
    WHERE engagement_score IS NOT NULL
)
GROUP BY decile
