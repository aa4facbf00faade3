WITH lines AS (SELECT *, count(*) OVER (PARTITION BY stock_code) AS n FROM {{basket_lines}})
SELECT a.stock_code AS stock_code_a, b.stock_code AS stock_code_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(DISTINCT invoice_number) FROM lines) / (a.n * b.n) AS lift
FROM lines AS a JOIN lines AS b ON a.invoice_number = b.invoice_number AND a.stock_code < b.stock_code
GROUP BY a.stock_code, b.stock_code, a.n, b.n
HAVING count(*) >= 5
