WITH records AS (
    SELECT dataset, row_no, count(*)::INTEGER AS n_columns,
           bool_or(value IS NULL OR list_contains({{missing_markers}}, value)) AS incomplete
    FROM {{raw_columns}} LEFT JOIN {{raw_cells}} USING (dataset, column_name)
    GROUP BY dataset, row_no
)
SELECT dataset, 'raw' AS stage, count(row_no) AS n_rows, n_columns FROM records GROUP BY dataset, n_columns
UNION ALL
SELECT dataset, 'cleaned', count(*) FILTER (NOT incomplete), n_columns FROM records GROUP BY dataset, n_columns
