SELECT customer_id, category, days_since_last_purchase, risk,
       row_number() OVER (PARTITION BY category ORDER BY risk DESC, purchase_amount DESC NULLS LAST, customer_id) AS priority
FROM customer_records JOIN {{rule_risk_scores}} USING (customer_id)
WHERE days_since_last_purchase >= 60 AND churned IS DISTINCT FROM 1
