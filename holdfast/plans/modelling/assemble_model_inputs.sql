WITH records AS {{usable_customers}}
SELECT customer_id, features_raw FROM {{raw_inputs}}
