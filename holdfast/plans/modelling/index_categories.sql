WITH counts AS (
    SELECT column_name, text_value, count(*) AS n_rows
    FROM (UNPIVOT {{usable_customers}} ON category, gender, device, payment_method INTO NAME column_name VALUE text_value)
    GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, text_value) - 1)::DOUBLE AS value_index
FROM counts
