SELECT invoice_date, count(*) AS n_rows, invoice_date_value AS parsed_at,
       strftime(invoice_date_value, '%Y-%m-%d %H:%M') AS formatted
FROM {{checked_purchases}}
GROUP BY ALL
