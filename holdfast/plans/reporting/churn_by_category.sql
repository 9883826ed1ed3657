SELECT segment AS category, total AS total_customers, churn_rate, avg_rating, avg_purchase
FROM {{explore_customers}}
WHERE report = 'category'
