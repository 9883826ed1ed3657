SELECT customer_id,
       count(DISTINCT purchase_date) AS n_visits,
       sum(purchase_amount) / n_visits AS spend_per_visit,
       n_visits - 1 AS x,
       (max(purchase_date) - min(purchase_date))::INTEGER AS t,
       (max(max(purchase_date)) OVER () - min(purchase_date))::INTEGER AS age
FROM {{attributed_purchases}}
GROUP BY customer_id
