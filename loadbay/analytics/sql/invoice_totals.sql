SELECT invoice_number, min(invoice_date) AS invoice_date, min(customer_id) AS customer_id,
       min(country) AS country, count(*) AS n_lines, count(DISTINCT stock_code) AS n_products,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity, coalesce(sum(amount), 0) AS amount
FROM {{purchase_amounts}}
WHERE invoice_number IS NOT NULL
GROUP BY invoice_number
