SELECT measure, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_value, max(x) AS max_value
FROM (SELECT unnest(['age', 'purchase_amount', 'quantity', 'rating', 'review_length', 'total_past_purchases']) AS measure)
LEFT JOIN (
    UNPIVOT (SELECT COLUMNS(* EXCLUDE (customer_id, gender, category, payment_method, device, purchase_date))::DOUBLE
             FROM customer_records)
    ON COLUMNS(*) INTO NAME measure VALUE x
) USING (measure)
GROUP BY measure
