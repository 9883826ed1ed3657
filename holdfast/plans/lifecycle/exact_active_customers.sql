-- The exact counts that the buyer estimates approximate.
WITH bought AS (
    SELECT DISTINCT customer_id, date_trunc('month', purchase_date)::DATE AS month,
           unnest([false, true]) AS all_categories, unnest([category, NULL]) AS category
    FROM {{attributed_purchases}}
)
SELECT m.month AS month_start, m.all_categories, m.category,
       count(DISTINCT customer_id) FILTER (b.month = m.month) AS buyers, count(DISTINCT customer_id) AS buyers_3m
FROM (SELECT DISTINCT month, all_categories, category FROM bought) m
JOIN bought b ON b.all_categories = m.all_categories AND b.category IS NOT DISTINCT FROM m.category
             AND b.month BETWEEN m.month - INTERVAL 2 MONTH AND m.month
GROUP BY ALL
