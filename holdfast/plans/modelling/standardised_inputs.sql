SELECT customer_id, [coalesce((x - means[i]) / deviations[i], 0) FOR x, i IN features_raw] AS features
FROM {{assemble_model_inputs}}, {{input_scales}}
