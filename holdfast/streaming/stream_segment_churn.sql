SELECT category, count(*) AS total, count(*) FILTER (churned = 1) AS n_churned,
       avg(churned) AS churn_rate, avg(rating) AS avg_rating, avg(purchase_amount) AS avg_purchase
FROM {{upsert_customer_updates}}
GROUP BY category
