SELECT * REPLACE (
    nullif(customer_id, '') AS customer_id, nullif(gender, '') AS gender, nullif(category, '') AS category,
    nullif(payment_method, '') AS payment_method, nullif(device, '') AS device
)
FROM customer_records
