WITH columns AS (
    SELECT file_id, generate_subscripts(header, 1)::INTEGER AS column_no, unnest(header) AS column_name,
           len(header)::INTEGER AS n_columns, list_has_any(header, ['InvoiceDate', 'invoice_date']) AS has_date
    FROM {{csv_headers}}
    WHERE dataset = 'user_purchase'
), counted AS (
    SELECT file_id, column_no, column_name, n_columns, count(record_no) AS n_raw,
           count(record_no) FILTER (fields[column_no] IS NULL OR list_contains({{missing_markers}}, fields[column_no]))
               AS n_missing,
           count(*) FILTER (complete) AS n_complete,
           has_date AND count(*) FILTER (refuses_file) = 0 AS accepted
    FROM columns LEFT JOIN {{dated_purchase_records}} USING (file_id)
    GROUP BY file_id, column_no, column_name, n_columns, has_date
)
SELECT file_id, 'raw' AS stage, column_no, column_name, n_columns, n_raw AS n_rows, n_missing AS missing_count
FROM counted
UNION ALL
SELECT file_id, 'cleaned', column_no, column_name, n_columns, n_complete, 0 FROM counted WHERE accepted
