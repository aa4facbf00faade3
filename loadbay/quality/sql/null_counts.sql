SELECT dataset, column_name, count(row_no) AS n_rows, count(row_no) - count(value) AS null_count,
       count(row_no) FILTER (value IS NULL OR list_contains({{missing_markers}}, value)) AS missing_count
FROM {{raw_columns}} LEFT JOIN {{raw_cells}} USING (dataset, column_name)
GROUP BY dataset, column_name
