WITH days AS (SELECT DISTINCT customer_id, purchase_date FROM {{attributed_purchases}}),
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(purchase_date)), max(purchase_date), INTERVAL 1 MONTH))::DATE AS month_start
    FROM days
), standing AS (
    SELECT month_start, customer_id,
           last_day(month_start) - max(purchase_date) <= 90 AS active,
           min(purchase_date) >= month_start AS is_new,
           coalesce(month_start - 1 - max(purchase_date) FILTER (purchase_date < month_start) <= 90, false) AS was_active
    FROM months JOIN days ON purchase_date <= last_day(month_start)
    GROUP BY month_start, customer_id
)
SELECT month_start,
       count(*) FILTER (active) AS n_active,
       count(*) FILTER (is_new) AS n_new,
       count(*) FILTER (was_active AND NOT active) AS n_lapsed,
       count(*) FILTER (active AND NOT was_active AND NOT is_new) AS n_won_back,
       n_lapsed / nullif(count(*) FILTER (was_active), 0) AS churn_rate
FROM standing
GROUP BY month_start
