WITH records AS (
    SELECT DISTINCT * FROM scoring_requests
    WHERE COLUMNS(* EXCLUDE customer_id) IS NOT NULL AND quantity > 0 AND purchase_amount >= 0 AND total_past_purchases >= 0
)
SELECT request_id, [coalesce((x - means[i]) / deviations[i], 0) FOR x, i IN features_raw] AS features, n_unseen
FROM {{raw_inputs}}, {{input_scales}}
