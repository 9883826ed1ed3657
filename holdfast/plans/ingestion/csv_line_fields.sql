-- Every line with its unquoted fields, which are null where the quoting is unsound.
SELECT *,
       CASE WHEN regexp_full_match(raw_line, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*')
            THEN [CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
                  FOR f IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
       END AS fields
FROM customer_csv_lines
