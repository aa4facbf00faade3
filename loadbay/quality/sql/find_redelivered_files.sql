WITH files AS (
    SELECT file_id, min(arrived_at) AS arrived_at, count(*) AS n_rows, list(texts ORDER BY texts) AS content
    FROM {{checked_purchases}}
    GROUP BY file_id
)
SELECT file_id, first(file_id) OVER (PARTITION BY content ORDER BY arrived_at, file_id) AS original_file_id, n_rows
FROM files
QUALIFY file_id <> original_file_id
