-- One row with the mean and sample deviation of every input, in slot order.
SELECT list(mean ORDER BY slot) AS means, list(deviation ORDER BY slot) AS deviations
FROM (
    SELECT slot, avg(x) AS mean, CASE WHEN min(x) < max(x) THEN stddev_samp(x) END AS deviation
    FROM (SELECT generate_subscripts(features_raw, 1) AS slot, unnest(features_raw) AS x FROM {{assemble_model_inputs}})
    GROUP BY slot
)
