-- Within a load, the values that are new to a dimension are numbered in their order.
WITH loaded AS (
    SELECT 1 AS load_no, invoice_number, stock_code, quantity, invoice_date, unit_price, customer_id, country
    FROM user_purchase
    UNION ALL
    SELECT 2, invoice_number, stock_code_value, quantity_value, invoice_date_value, unit_price_value,
           customer_id, country_value
    FROM {{checked_purchases}}
    WHERE fits
), lines AS (
    SELECT * REPLACE (nullif(customer_id, '') AS customer_id, nullif(stock_code, '') AS stock_code,
                      nullif(country, '') AS country)
    FROM loaded
), customers AS (
    SELECT customer_id, row_number() OVER (ORDER BY min(load_no), customer_id) AS customer_key
    FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id
), products AS (
    SELECT stock_code, row_number() OVER (ORDER BY min(load_no), stock_code) AS product_key
    FROM lines WHERE stock_code IS NOT NULL GROUP BY stock_code
), countries AS (
    SELECT country, row_number() OVER (ORDER BY min(load_no), country) AS country_key
    FROM lines WHERE country IS NOT NULL GROUP BY country
)
SELECT load_no, invoice_number,
       coalesce(strftime(invoice_date, '%Y%m%d')::INTEGER, 0) AS date_key, invoice_date::DATE AS sales_date,
       coalesce(customer_key, 0) AS customer_key, customer_id,
       coalesce(product_key, 0) AS product_key, stock_code,
       coalesce(country_key, 0) AS country_key, country,
       quantity, unit_price, (quantity * unit_price::DECIMAL(28, 3))::DECIMAL(38, 3) AS amount
FROM lines
LEFT JOIN customers USING (customer_id)
LEFT JOIN products USING (stock_code)
LEFT JOIN countries USING (country)
