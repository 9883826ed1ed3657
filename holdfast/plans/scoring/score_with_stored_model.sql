SELECT request_id, customer_id, raw_score, 1 / (1 + exp(-raw_score)) AS probability, (raw_score > 0)::INTEGER AS prediction
FROM (SELECT DISTINCT request_id, customer_id FROM scoring_requests)
JOIN (SELECT request_id, sum(term) AS raw_score FROM {{request_terms}} GROUP BY request_id) USING (request_id)
