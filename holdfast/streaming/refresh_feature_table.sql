WITH records AS (SELECT * EXCLUDE last_update_id FROM {{upsert_customer_updates}}),
changed AS (
    SELECT customer_id FROM (FROM records EXCEPT FROM customer_records)
    UNION
    SELECT customer_id FROM (FROM customer_records EXCEPT FROM records)
)
SELECT c.customer_id,
       CASE WHEN new.customer_id IS NULL THEN 'delete'
            WHEN c.customer_id IN (SELECT customer_id FROM customer_records) THEN 'update' ELSE 'insert' END AS change_kind,
       spend_per_item, return_rate, is_high_spender, is_inactive, is_low_rating, is_frequent_buyer,
       is_high_returner, engagement_score, purchase_year, purchase_month, purchase_day, log_purchase
FROM changed c LEFT JOIN {{derived_features}} new ON new.customer_id = c.customer_id
