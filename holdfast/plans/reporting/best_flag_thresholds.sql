WITH names AS (
    SELECT unnest(['age', 'purchase_amount', 'quantity', 'rating', 'review_length', 'days_since_last_purchase',
                   'total_past_purchases', 'returns', 'discount_used', 'is_member']) AS column_name
), cells AS (
    UNPIVOT (SELECT COLUMNS(* EXCLUDE (customer_id, gender, category, payment_method, device, purchase_date))::DOUBLE
             FROM customer_records WHERE churned IN (0, 1))
    ON COLUMNS(* EXCLUDE churned) INTO NAME column_name VALUE threshold
), sides AS (
    SELECT DISTINCT column_name, threshold,
           count(*) OVER below AS n_below, count(*) OVER whole - n_below AS n_above,
           avg(churned) OVER whole AS rate, avg(churned) OVER below AS rate_below,
           (sum(churned) OVER whole - sum(churned) OVER below) / n_above AS rate_above
    FROM cells
    WINDOW whole AS (PARTITION BY column_name), below AS (PARTITION BY column_name ORDER BY threshold)
), best AS (
    SELECT *, 2 * rate * (1 - rate) - (n_below * 2 * rate_below * (1 - rate_below)
                                       + n_above * 2 * rate_above * (1 - rate_above)) / (n_below + n_above) AS gain
    FROM sides
    WHERE n_above > 0
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY round(gain, 14) DESC, threshold) = 1
)
SELECT column_name, threshold, gain, n_below, n_above, rate_below, rate_above
FROM names LEFT JOIN best USING (column_name)
