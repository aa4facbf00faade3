-- Every value of the three raw datasets, with its column and a number for its row.
SELECT 'user_purchase_raw' AS dataset, *
FROM (SELECT row_number() OVER () AS row_no, * EXCLUDE (file_id, arrived_at) FROM user_purchase_raw)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'movie_review', *
FROM (SELECT row_number() OVER () AS row_no, * EXCLUDE (arrived_at) FROM movie_review)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'loan_application', *
FROM (SELECT row_number() OVER () AS row_no, * FROM loan_application)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
