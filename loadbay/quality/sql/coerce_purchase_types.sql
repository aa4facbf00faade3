SELECT file_id, invoice_number, stock_code, quantity_value AS quantity,
       invoice_date_value AS invoice_date, unit_price_value AS unit_price,
       customer_number AS customer_id,
       [name FOR name IN p.failed_columns IF name IN ('quantity', 'invoice_date', 'unit_price')]
           || if(p.customer_id IS NOT NULL AND customer_number IS NULL, ['customer_id'], []) AS failed_columns
FROM {{checked_purchases}} AS p
