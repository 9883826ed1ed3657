WITH counted AS (FROM {{engineer_features}} WHERE churned IN (0, 1))
SELECT is_high_spender, is_inactive, is_low_rating, is_frequent_buyer, is_high_returner,
       count(*) AS total, sum(churned)::BIGINT AS n_churned, avg(churned) AS churn_rate,
       avg(churned) / (SELECT nullif(avg(churned), 0) FROM counted) AS lift,
       sum(churned) / (SELECT nullif(sum(churned), 0) FROM counted) AS churn_share
FROM counted
GROUP BY is_high_spender, is_inactive, is_low_rating, is_frequent_buyer, is_high_returner
