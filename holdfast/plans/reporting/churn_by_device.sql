SELECT segment AS device, total, churn_rate FROM {{explore_customers}} WHERE report = 'device'
