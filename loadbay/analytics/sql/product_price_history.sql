WITH changes AS (
    SELECT stock_code, invoice_date::DATE AS valid_from, max(unit_price) AS price
    FROM user_purchase
    WHERE stock_code <> '' AND invoice_date IS NOT NULL AND quantity > 0 AND unit_price > 0
    GROUP BY stock_code, valid_from
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY stock_code ORDER BY valid_from)
)
SELECT stock_code, (row_number() OVER in_time)::INTEGER AS version_no, price AS unit_price, valid_from,
       lead(valid_from) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY stock_code ORDER BY valid_from)
