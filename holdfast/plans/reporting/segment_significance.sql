WITH segmented AS (
    SELECT churned, category, gender, device, payment_method, is_member::VARCHAR AS is_member,
           discount_used::VARCHAR AS discount_used, month(purchase_date)::VARCHAR AS purchase_month,
           dayofweek(purchase_date)::VARCHAR AS purchase_day
    FROM customer_records
    WHERE churned IN (0, 1)
), segments AS (
    SELECT dimension, count(*) AS n, sum(churned) AS left_, n - left_ AS stayed
    FROM (UNPIVOT segmented ON COLUMNS(* EXCLUDE churned) INTO NAME dimension VALUE segment)
    GROUP BY dimension, segment
), expected AS (
    SELECT *, n * sum(left_) OVER d / sum(n) OVER d AS e_left, n * sum(stayed) OVER d / sum(n) OVER d AS e_stayed
    FROM segments
    WINDOW d AS (PARTITION BY dimension)
)
SELECT dimension, coalesce(sum(n), 0)::BIGINT AS n_rows, count(n) AS n_segments,
       CASE WHEN n_segments > 1 AND sum(left_) > 0 AND sum(stayed) > 0
            THEN sum((left_ - e_left) ^ 2 / e_left + (stayed - e_stayed) ^ 2 / e_stayed) END AS chi_square,
       CASE WHEN chi_square IS NOT NULL THEN n_segments - 1 END AS degrees_of_freedom,
       sqrt(chi_square / n_rows) AS cramers_v
FROM (SELECT unnest(['category', 'gender', 'device', 'payment_method', 'is_member', 'discount_used',
                     'purchase_month', 'purchase_day']) AS dimension)
LEFT JOIN expected USING (dimension)
GROUP BY dimension
