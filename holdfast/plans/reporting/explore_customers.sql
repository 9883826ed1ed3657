SELECT CASE WHEN grouping(category) = 0 THEN 'category' WHEN grouping(device) = 0 THEN 'device'
            WHEN grouping(is_member) = 0 THEN 'is_member' WHEN grouping(label) = 0 THEN 'churned'
            ELSE 'overall' END AS report,
       CASE WHEN grouping(category, device, is_member, label) = 15 THEN 'all'
            ELSE coalesce(category, device, is_member::VARCHAR, label::VARCHAR) END AS segment,
       count(*) AS total,
       count(*) FILTER (churned = 1) AS n_churned,
       n_churned / nullif(total, 0) AS churned_share,
       round((sum(churned) / count(churned))::VARCHAR::DECIMAL(38, 20), 3)::DOUBLE AS churn_rate,
       round((sum(rating) / count(rating))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS avg_rating,
       round((avg(purchase_amount))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS avg_purchase,
       round((sum(age) / count(age))::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS avg_age,
       round((sum(days_since_last_purchase) / count(days_since_last_purchase))::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS avg_days_inactive,
       round((sum(returns) / count(returns))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS avg_returns
FROM (SELECT *, churned AS label FROM customer_records)
GROUP BY GROUPING SETS (category, device, is_member, label, ())
