WITH records AS (FROM customer_records)
FROM {{derived_features}}
