WITH lines AS (SELECT * FROM {{csv_line_fields}} WHERE raw_line <> '' AND fields IS NOT NULL),
headers AS (SELECT * FROM lines WHERE line_no = 1),
names AS (
    SELECT file_name, generate_subscripts(fields, 1) AS position, unnest(fields) AS column_name FROM headers
), cells AS (
    SELECT l.file_name, generate_subscripts(l.fields, 1) AS position, unnest(l.fields) AS field
    FROM lines l JOIN headers h USING (file_name)
    WHERE l.line_no > 1 AND l.raw_line <> h.raw_line AND len(l.fields) = len(h.fields)
), tested AS (
    SELECT *,
           regexp_full_match(field, '[+-]?[0-9]+') AND try_cast(field AS INTEGER) IS NOT NULL AS is_int,
           regexp_full_match(field, '[+-]?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL AS is_bigint,
           regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND coalesce(isfinite(try_cast(field AS DOUBLE)), false) AS is_double,
           regexp_full_match(field, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               AND coalesce(try_cast(field AS DATE) >= DATE '0001-01-01', false) AS is_date
    FROM cells
)
SELECT file_name, position::INTEGER AS position, column_name,
       CASE WHEN bool_and(is_int) FILTER (field <> '') THEN 'int'
            WHEN bool_and(is_bigint) FILTER (field <> '') THEN 'bigint'
            WHEN bool_and(is_double) FILTER (field <> '') THEN 'double'
            WHEN bool_and(is_date) FILTER (field <> '') THEN 'date'
            ELSE 'string' END AS data_type,
       count(field) AS n_rows,
       count(*) FILTER (field = '') AS n_empty
FROM names LEFT JOIN tested USING (file_name, position)
GROUP BY file_name, position, column_name
