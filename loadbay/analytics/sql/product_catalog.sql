WITH lines AS (
    SELECT *, nullif(trim(detail, ' '), '') AS description,
           count(*) OVER (PARTITION BY stock_code, trim(detail, ' ')) AS n_uses
    FROM user_purchase
    WHERE stock_code <> ''
)
SELECT stock_code,
       first(description ORDER BY n_uses DESC, description) FILTER (description IS NOT NULL) AS detail,
       count(DISTINCT description) AS n_descriptions, count(*) AS n_lines,
       min(invoice_date) AS first_seen, max(invoice_date) AS last_seen,
       first(unit_price ORDER BY invoice_date DESC, unit_price DESC)
           FILTER (invoice_date IS NOT NULL AND unit_price > 0) AS latest_price
FROM lines
GROUP BY stock_code
