SELECT count(*) AS total, count(*) FILTER (churned = 1) AS n_churned, n_churned / nullif(total, 0) AS churn_rate
FROM customer_records
