WITH records AS {{usable_customers}},
cells AS (
    UNPIVOT (SELECT customer_id, COLUMNS(* EXCLUDE (customer_id, gender, category, payment_method, device,
                                                    purchase_date, purchase_year))::DOUBLE
             FROM {{derived_features}})
    ON COLUMNS(* EXCLUDE customer_id) INTO NAME input VALUE x
)
SELECT a.input AS input_a, b.input AS input_b, count(*) AS n_rows,
       CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
FROM cells a JOIN cells b ON a.customer_id = b.customer_id AND a.input < b.input
GROUP BY a.input, b.input
