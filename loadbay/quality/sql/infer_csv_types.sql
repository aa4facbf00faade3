WITH header_columns AS (
    SELECT file_id, generate_subscripts(header, 1)::INTEGER AS column_no, unnest(header) AS column_name
    FROM {{csv_headers}}
), cells AS (
    SELECT file_id, generate_subscripts(fields, 1) AS column_no, nullif(unnest(fields), '') AS value
    FROM {{csv_records}}
), judged AS (
    SELECT *, regexp_full_match(value, ' *[+-]?[0-9]+ *') AS whole FROM cells WHERE value IS NOT NULL
)
SELECT file_id, c.column_no, column_name,
       CASE WHEN count(value) = 0 THEN 'string'
            WHEN bool_and(whole AND try_cast(value AS INTEGER) IS NOT NULL) THEN 'int'
            WHEN bool_and(whole AND try_cast(value AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'))
            THEN 'double' ELSE 'string' END AS inferred_type,
       count(value) AS n_values
FROM header_columns AS c LEFT JOIN judged USING (file_id, column_no)
GROUP BY file_id, c.column_no, column_name
