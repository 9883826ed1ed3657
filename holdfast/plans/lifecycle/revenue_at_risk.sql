SELECT year(make_timestamp(epoch_us(purchased_at))::DATE)::INTEGER AS purchase_year, category,
       count(*) AS n_purchases, count(*) - count(risk) AS n_unmatched,
       sum(purchase_amount) AS revenue, coalesce(sum(purchase_amount * risk), 0) AS revenue_at_risk
FROM (SELECT DISTINCT * FROM purchase_log WHERE purchase_amount IS NOT NULL)
ANTI JOIN return_log USING (purchase_id)
LEFT JOIN {{rule_risk_scores}} USING (customer_id)
GROUP BY ALL
