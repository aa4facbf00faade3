WITH purchase_text AS {{purchases_by_position}},
files AS (
    SELECT file_id, count(*) AS n_records, sum(amount) AS amount,
           min(record_no) FILTER (n_fields <> 8 OR NOT fits) AS bad_record_no,
           arg_min(if(n_fields <> 8, 'field_count', 'bad_value'), record_no)
               FILTER (n_fields <> 8 OR NOT fits) AS reason
    FROM {{purchase_values}}
    GROUP BY file_id
)
SELECT file_id, if(broken, 'broken', coalesce(reason, 'loaded')) AS outcome, bad_record_no,
       if(reason IS NULL, coalesce(n_records, 0), 0) AS rows_loaded,
       if(reason IS NULL, coalesce(amount, 0), 0)::DECIMAL(38, 3) AS amount
FROM {{csv_headers}} LEFT JOIN files USING (file_id)
WHERE dataset = 'user_purchase'
