-- Every line with its typed values, its status, and why it is rejected if it is.
WITH layout(position, name, kind) AS (
    VALUES (1, 'customer_id', 'string'),
           (2, 'age', 'int'),
           (3, 'gender', 'string'),
           (4, 'category', 'string'),
           (5, 'purchase_amount', 'double'),
           (6, 'quantity', 'int'),
           (7, 'rating', 'int'),
           (8, 'review_length', 'int'),
           (9, 'days_since_last_purchase', 'int'),
           (10, 'total_past_purchases', 'int'),
           (11, 'returns', 'int'),
           (12, 'discount_used', 'int'),
           (13, 'payment_method', 'string'),
           (14, 'device', 'string'),
           (15, 'is_member', 'int'),
           (16, 'purchase_date', 'date'),
           (17, 'churned', 'int')
), lines AS {{csv_line_fields}},
cells AS (
    SELECT line_id, unnest(fields) AS field, generate_subscripts(fields, 1) AS position FROM lines
), unfit AS (
    SELECT line_id, arg_min(name, position) AS unfit_column
    FROM cells JOIN layout USING (position)
    WHERE field <> '' AND NOT coalesce(CASE kind
        WHEN 'string' THEN true
        WHEN 'int' THEN regexp_full_match(field, '[+-]?[0-9]+') AND try_cast(field AS INTEGER) IS NOT NULL
        WHEN 'double' THEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                           AND isfinite(try_cast(field AS DOUBLE))
        ELSE regexp_full_match(field, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(field AS DATE) >= DATE '0001-01-01'
    END, false)
    GROUP BY line_id
)
SELECT line_id, file_name, line_no, raw_line,
       CASE WHEN fields IS NULL OR len(fields) <> 17 THEN 'bad_shape'
            WHEN fields[1] = '' THEN 'missing_id'
            WHEN unfit_column IS NOT NULL THEN 'bad_value' END AS reason,
       CASE reason WHEN 'missing_id' THEN 'customer_id' WHEN 'bad_value' THEN unfit_column END AS column_name,
       CASE WHEN line_no = 1 OR raw_line = '' THEN 'skipped'
            WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status,
       nullif(fields[1], '') AS customer_id,
       try_cast(fields[2] AS INTEGER) AS age,
       nullif(fields[3], '') AS gender,
       nullif(fields[4], '') AS category,
       try_cast(fields[5] AS DOUBLE) AS purchase_amount,
       try_cast(fields[6] AS INTEGER) AS quantity,
       try_cast(fields[7] AS INTEGER) AS rating,
       try_cast(fields[8] AS INTEGER) AS review_length,
       try_cast(fields[9] AS INTEGER) AS days_since_last_purchase,
       try_cast(fields[10] AS INTEGER) AS total_past_purchases,
       try_cast(fields[11] AS INTEGER) AS returns,
       try_cast(fields[12] AS INTEGER) AS discount_used,
       nullif(fields[13], '') AS payment_method,
       nullif(fields[14], '') AS device,
       try_cast(fields[15] AS INTEGER) AS is_member,
       try_cast(fields[16] AS DATE) AS purchase_date,
       try_cast(fields[17] AS INTEGER) AS churned
FROM lines LEFT JOIN unfit USING (line_id)
