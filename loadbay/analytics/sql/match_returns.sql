WITH lines AS (
    SELECT * FROM user_purchase WHERE invoice_date IS NOT NULL AND customer_id <> '' AND stock_code <> ''
), sales AS (
    SELECT * FROM lines
    WHERE quantity > 0
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, stock_code, invoice_date
        ORDER BY invoice_number DESC NULLS LAST, unit_price DESC NULLS LAST) = 1
)
SELECT r.invoice_number, r.customer_id, r.stock_code, r.quantity, r.invoice_date,
       s.invoice_number AS sale_invoice_number, s.invoice_date AS sale_date, s.unit_price AS sale_unit_price
FROM (SELECT * FROM lines WHERE quantity < 0) AS r
ASOF LEFT JOIN sales AS s
    ON r.customer_id = s.customer_id AND r.stock_code = s.stock_code AND r.invoice_date >= s.invoice_date
