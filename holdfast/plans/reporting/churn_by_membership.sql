SELECT segment::INTEGER AS is_member, total, churn_rate, avg_purchase
FROM {{explore_customers}}
WHERE report = 'is_member'
