WITH purchases AS (
    SELECT DISTINCT purchase_id, customer_id, purchased_at::DATE AS day, received_at::DATE AS received, purchase_amount, rating
    FROM purchase_log WHERE customer_id IS NOT NULL AND purchased_at IS NOT NULL
), span AS (SELECT min(day) AS first_day, max(day) AS horizon FROM purchases),
month_ends AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', first_day), horizon::TIMESTAMP, INTERVAL 1 MONTH))) AS snapshot_date, horizon
    FROM span
), returned AS (SELECT purchase_id, min(received_at::DATE) AS returned FROM return_log GROUP BY ALL),
known AS (
    SELECT snapshot_date, horizon, customer_id, (snapshot_date - max(day))::INT AS days_since_last_purchase,
        count(*) AS n_purchases, count(*) FILTER (returned <= snapshot_date) AS n_returned,
        sum(purchase_amount) AS total_spent, avg(rating) AS avg_rating
    FROM month_ends JOIN purchases ON day <= snapshot_date AND received <= snapshot_date
    LEFT JOIN returned USING (purchase_id)
    WHERE snapshot_date <= horizon GROUP BY snapshot_date, horizon, customer_id
)
SELECT * EXCLUDE (horizon),
    CASE WHEN snapshot_date + 90 <= horizon THEN (NOT EXISTS (
        FROM purchases p WHERE p.customer_id = known.customer_id AND p.day - snapshot_date BETWEEN 1 AND 90
    ))::INT END AS churned
FROM known WHERE days_since_last_purchase <= 90
