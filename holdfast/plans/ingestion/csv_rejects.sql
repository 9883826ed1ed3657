SELECT line_id, file_name, line_no, raw_line, reason, column_name
FROM {{judged_csv_lines}}
WHERE status = 'rejected'
