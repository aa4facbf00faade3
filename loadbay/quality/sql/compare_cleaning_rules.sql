SELECT CASE WHEN incomplete THEN 'dropped'
            WHEN invoice_date_value IS NULL THEN 'error' ELSE 'kept' END AS cleaning_verdict,
       CASE WHEN invoice_date_value IS NULL THEN 'error'
            WHEN coalesce(customer_id, '') = '' THEN 'dropped' ELSE 'kept' END AS loading_verdict,
       count(*) AS n_rows, count(DISTINCT file_id) AS n_files
FROM {{checked_purchases}}
GROUP BY ALL
