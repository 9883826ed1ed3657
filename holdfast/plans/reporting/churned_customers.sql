SELECT customer_id, age, purchase_amount, quantity, rating, review_length, total_past_purchases
FROM customer_records
WHERE churned = 1
