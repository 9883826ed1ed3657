SELECT customer_id, last_purchase_date, last_purchase_date + 91 AS inactive_from, next_purchase_date
FROM {{purchase_pauses}}
WHERE coalesce(next_purchase_date, horizon) - last_purchase_date > 90
