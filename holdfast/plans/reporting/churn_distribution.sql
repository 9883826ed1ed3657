SELECT churned, count(*) AS count FROM customer_records GROUP BY churned
