-- The records after the header of each raw file. An unquoted empty field is null.
SELECT file_id, dataset, header, unnest(records[2:]) AS fields,
       generate_subscripts(records[2:], 1)::BIGINT AS record_no
FROM {{csv_headers}}
