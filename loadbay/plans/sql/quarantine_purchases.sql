SELECT file_id, invoice_number, stock_code, detail, quantity, invoice_date, unit_price, customer_id, country,
       failed_columns
FROM {{checked_purchases}}
WHERE NOT fits
