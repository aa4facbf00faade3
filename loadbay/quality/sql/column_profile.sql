WITH counted AS (
    SELECT dataset, column_name, value, count(*) AS n FROM {{raw_cells}} WHERE value IS NOT NULL GROUP BY ALL
)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS n_values, count(n) AS n_distinct,
       min(length(value))::INTEGER AS min_length, max(length(value))::INTEGER AS max_length,
       first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_count
FROM {{raw_columns}} LEFT JOIN counted USING (dataset, column_name)
WHERE dataset = 'user_purchase_raw'
GROUP BY column_name
