-- The records of the raw purchase files, with their fields bound by position.
SELECT file_id, record_no, len(fields) AS n_fields,
       fields[1] AS invoice_number, fields[2] AS stock_code, fields[3] AS detail,
       fields[4] AS quantity, fields[5] AS invoice_date, fields[6] AS unit_price,
       fields[7] AS customer_id, fields[8] AS country
FROM {{csv_records}}
WHERE dataset = 'user_purchase'
