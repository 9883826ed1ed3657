WITH deciding AS (
    SELECT * FROM customer_updates
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT *, NULL::BIGINT AS last_update_id FROM customer_records ANTI JOIN deciding USING (customer_id)
UNION ALL
SELECT customer_id, age, gender, category, purchase_amount, quantity, rating, review_length, days_since_last_purchase,
       total_past_purchases, returns, discount_used, payment_method, device, is_member, purchase_date, churned, update_id
FROM deciding
WHERE NOT is_deleted
