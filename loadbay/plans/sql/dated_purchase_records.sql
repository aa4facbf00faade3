-- The records of the raw purchase files, with the place and value of their date, and whether they have no gap.
WITH located AS (
    SELECT *, list_position([name IN ('InvoiceDate', 'invoice_date') FOR name IN header], true) AS date_at,
           len(fields) = len(header) AND list_count(fields) = len(fields)
               AND NOT list_has_any(fields, {{missing_markers}}) AS complete
    FROM {{csv_records}}
    WHERE dataset = 'user_purchase'
)
SELECT *,
       CASE WHEN regexp_full_match(fields[date_at], '\d\d?/\d\d?/\d{4} +\d\d?:\d\d?')
                 AND NOT contains(fields[date_at], '/0000 ')
            THEN try_strptime(regexp_replace(fields[date_at], ' +', ' '), '%m/%d/%Y %H:%M')
       END AS moment,
       len(fields) > len(header) OR (complete AND moment IS NULL) AS refuses_file
FROM located
