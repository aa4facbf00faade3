SELECT step_no, step_name, copies IS NOT NULL AS table_exists,
       if(copies IS NULL, NULL, 8) AS n_columns,
       copies * (SELECT count(*) FROM user_purchase) AS total_rows
FROM (VALUES (1, 'create_schema', NULL), (2, 'create_table', 0), (3, 'append', 1),
             (4, 'create_again', 1), (5, 'append_again', 2), (6, 'clear', 0), (7, 'reload', 1),
             (8, 'drop', NULL), (9, 'drop_again', NULL)) AS steps(step_no, step_name, copies)
