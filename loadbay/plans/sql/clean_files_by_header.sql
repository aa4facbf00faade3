WITH accepted AS (
    SELECT * FROM {{dated_purchase_records}}
    WHERE date_at IS NOT NULL
    QUALIFY NOT bool_or(refuses_file) OVER (PARTITION BY file_id)
)
SELECT file_id, header AS column_names,
       fields[:date_at - 1] || [strftime(moment, '%Y-%m-%d %H:%M')] || fields[date_at + 1:] AS fields
FROM accepted
WHERE complete
