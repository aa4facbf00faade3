WITH RECURSIVE lines AS {{basket_lines}},
bound AS (SELECT greatest(10, count(DISTINCT invoice_number) / 500) AS min_count FROM lines),
itemsets(stock_codes, invoices) AS (
    SELECT [stock_code], list(invoice_number)
    FROM lines
    GROUP BY stock_code
    HAVING count(*) >= (SELECT min_count FROM bound)
    UNION ALL
    SELECT list_append(stock_codes, stock_code), list(invoice_number)
    FROM (SELECT stock_codes, unnest(invoices) AS invoice_number FROM itemsets) JOIN lines USING (invoice_number)
    WHERE stock_code > stock_codes[-1]
    GROUP BY stock_codes, stock_code
    HAVING count(*) >= (SELECT min_count FROM bound)
)
SELECT stock_codes, len(stock_codes)::INTEGER AS set_size, len(invoices) AS n_baskets
FROM itemsets
WHERE len(stock_codes) > 1
