WITH files AS (SELECT file_id, dataset, header FROM {{csv_headers}} WHERE header IS NOT NULL),
usual_headers AS (
    SELECT dataset, header AS usual
    FROM files
    GROUP BY dataset, header
    QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY count(*) DESC, min(file_id)) = 1
)
SELECT file_id, dataset, len(header)::INTEGER AS n_columns,
       list_sort(list_distinct([name FOR name IN usual IF NOT list_contains(header, name)])) AS missing_columns,
       list_sort(list_distinct([name FOR name IN header IF NOT list_contains(usual, name)])) AS extra_columns
FROM files JOIN usual_headers USING (dataset)
WHERE header <> usual
