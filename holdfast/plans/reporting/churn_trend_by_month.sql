WITH months AS (
    SELECT date_trunc('month', purchase_date) AS month, count(*) AS total, sum(churned)::BIGINT AS n_churned
    FROM customer_records
    WHERE purchase_date IS NOT NULL AND churned IN (0, 1)
    GROUP BY ALL
)
SELECT year(month)::INTEGER AS purchase_year, month(month)::INTEGER AS purchase_month, total, n_churned,
       n_churned / total AS churn_rate,
       (SELECT sum(n_churned) / sum(total) FROM months e
        WHERE e.month BETWEEN m.month - INTERVAL 2 MONTH AND m.month) AS trailing_rate,
       (SELECT e.n_churned / e.total FROM months e WHERE e.month = m.month - INTERVAL 1 YEAR) AS year_ago_rate
FROM months m
