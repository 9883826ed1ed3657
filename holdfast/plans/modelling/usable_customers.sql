SELECT *
FROM customer_records
WHERE COLUMNS(*) IS NOT NULL AND churned IN (0, 1) AND quantity > 0 AND purchase_amount >= 0 AND total_past_purchases >= 0
