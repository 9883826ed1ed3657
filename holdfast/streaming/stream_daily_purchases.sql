SELECT make_timestamp(epoch_us(purchased_at))::DATE AS purchase_date, category,
       count(*) FILTER (on_time) AS n_purchases,
       count(*) FILTER (NOT on_time) AS n_late,
       coalesce(sum(purchase_amount) FILTER (on_time), 0) AS revenue,
       count(*) FILTER (on_time AND purchase_amount > 100) AS n_high_spend,
       count(*) FILTER (on_time AND rating <= 2) AS n_low_rating
FROM (SELECT DISTINCT *, epoch_us(received_at) - epoch_us(purchased_at) <= 168 * 3600000000 AS on_time FROM purchase_log)
WHERE purchased_at IS NOT NULL
GROUP BY ALL
