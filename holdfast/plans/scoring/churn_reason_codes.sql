WITH contributions AS (
    SELECT request_id, input_name, sum(term) AS amount FROM {{request_terms}} WHERE input_name <> 'intercept' GROUP BY ALL
), compared AS (
    SELECT *, amount - avg(amount) OVER (PARTITION BY input_name) AS excess FROM contributions
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY excess DESC, input_name)::INTEGER AS reason_no,
       input_name, excess
FROM compared
WHERE excess > 1e-9
QUALIFY reason_no <= 3
