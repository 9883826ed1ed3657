SELECT segment::INTEGER AS churned, avg_age, avg_days_inactive, avg_returns
FROM {{explore_customers}}
WHERE report = 'churned'
