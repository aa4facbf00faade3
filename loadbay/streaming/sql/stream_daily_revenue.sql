SELECT invoice_date_value::DATE AS invoice_day, country_value AS country, count(*) AS n_lines,
       coalesce(sum(amount), 0) AS amount
FROM {{checked_purchases}}
WHERE fits AND invoice_date_value IS NOT NULL
GROUP BY invoice_day, country_value
