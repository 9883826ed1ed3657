SELECT grouping(category, device, payment_method, is_member)::INTEGER AS rolled_up,
       category, device, payment_method, is_member,
       count(*) AS total, count(*) FILTER (churned = 1) AS n_churned,
       avg(churned) AS churn_rate, avg(purchase_amount) AS avg_purchase
FROM customer_records
GROUP BY CUBE (category, device, payment_method, is_member)
HAVING count(*) > 0
