SELECT customer_id, request_id, requested_at, probability, prediction,
       count(*) OVER customer AS n_requests, (sum(prediction) OVER customer)::BIGINT AS n_flagged
FROM {{score_with_stored_model}} JOIN (SELECT DISTINCT request_id, requested_at FROM scoring_requests) USING (request_id)
WHERE customer_id IS NOT NULL
WINDOW customer AS (PARTITION BY customer_id)
QUALIFY row_number() OVER (customer ORDER BY requested_at DESC, request_id DESC) = 1
