SELECT definition_name, column_name, length_limit,
       count(*) FILTER (length(value) <= length_limit) AS n_within,
       count(*) FILTER (regexp_full_match(value[length_limit + 1:], ' +')) AS n_cut,
       count(*) FILTER (regexp_matches(value[length_limit + 1:], '[^ ]')) AS n_too_long,
       max(length(value))::INTEGER AS longest
FROM (VALUES ('refresh', 'stock_code', 30), ('refresh', 'detail', 1000), ('refresh', 'country', 30),
             ('known_customers', 'invoice_number', 10), ('known_customers', 'stock_code', 20),
             ('known_customers', 'detail', 1000), ('known_customers', 'country', 20),
             ('import', 'invoice_number', 20), ('import', 'stock_code', 20),
             ('import', 'detail', 1000), ('import', 'country', 30)
     ) AS limits(definition_name, column_name, length_limit)
LEFT JOIN {{raw_cells}} USING (column_name)
GROUP BY definition_name, column_name, length_limit
