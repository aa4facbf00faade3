-- The text columns of the three raw datasets.
SELECT table_name AS dataset, column_name
FROM information_schema.columns
WHERE table_name IN ('user_purchase_raw', 'movie_review', 'loan_application') AND data_type = 'VARCHAR'
