-- Every purchase date that the customer's next one does not follow within 90 days.
SELECT customer_id, purchase_date AS last_purchase_date,
       lead(purchase_date) OVER (PARTITION BY customer_id ORDER BY purchase_date) AS next_purchase_date,
       min(purchase_date) OVER (PARTITION BY customer_id) AS first_purchase_date,
       max(purchase_date) OVER () AS horizon
FROM (SELECT DISTINCT customer_id, purchase_date FROM {{attributed_purchases}})
QUALIFY next_purchase_date IS NULL OR next_purchase_date - purchase_date > 90
