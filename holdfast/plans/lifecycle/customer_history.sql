WITH events AS (
    SELECT * EXCLUDE (update_id, received_at) FROM customer_updates
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC) = 1
    UNION ALL BY NAME
    SELECT *, false AS is_deleted FROM customer_records
), ended AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST) AS valid_to FROM events
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST) AS version_no,
       changed_at AS valid_from, valid_to,
       age, gender, category, purchase_amount, quantity, rating, review_length, days_since_last_purchase,
       total_past_purchases, returns, discount_used, payment_method, device, is_member, purchase_date, churned
FROM ended
WHERE NOT is_deleted
