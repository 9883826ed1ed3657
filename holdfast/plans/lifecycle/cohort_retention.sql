WITH bought AS (
    SELECT DISTINCT customer_id, date_trunc('month', purchase_date)::DATE AS month FROM {{attributed_purchases}}
), members AS (SELECT customer_id, min(month) AS cohort_month FROM bought GROUP BY customer_id),
followed AS (
    SELECT *, unnest(generate_series(0, date_diff('month', cohort_month, (SELECT max(month) FROM bought)))) AS months_since
    FROM members
)
SELECT cohort_month, months_since::INTEGER AS months_since, count(*) AS cohort_size, count(month) AS n_buying,
       n_buying / cohort_size AS retention
FROM followed f
LEFT JOIN bought b ON b.customer_id = f.customer_id AND month = cohort_month + to_months(months_since::INTEGER)
GROUP BY cohort_month, months_since
