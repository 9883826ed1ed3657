SELECT customer_id, category, purchase_amount, quantity, rating, length(review_text)::INTEGER AS review_length,
       (max(purchase_date) OVER () - purchase_date)::INTEGER AS days_since_last_purchase,
       count(*) OVER buyer - 1 AS total_past_purchases,
       count(*) FILTER (returned) OVER buyer AS returns,
       discount_used, payment_method, device, purchase_date
FROM (SELECT *, purchase_id IN (SELECT purchase_id FROM return_log) AS returned FROM {{attributed_purchases}})
WINDOW buyer AS (PARTITION BY customer_id)
QUALIFY row_number() OVER (buyer ORDER BY purchased_at DESC, purchase_id DESC) = 1
