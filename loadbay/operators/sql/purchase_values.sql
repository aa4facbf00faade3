-- The rows of purchase_text, with each field's value in the purchase table and whether all fit.
WITH converted AS (
    SELECT *,
           CASE WHEN length(rtrim(stock_code, ' ')) <= 30 THEN stock_code[:30] END AS stock_code_value,
           CASE WHEN length(rtrim(detail, ' ')) <= 1000 THEN detail[:1000] END AS detail_value,
           CASE WHEN regexp_full_match(quantity, ' *[+-]?[0-9]+ *')
                THEN try_cast(quantity AS INTEGER) END AS quantity_value,
           CASE WHEN regexp_full_match(invoice_date, '\d\d?/\d\d?/\d{4} +\d\d?:\d\d?')
                     AND NOT contains(invoice_date, '/0000 ')
                THEN try_strptime(regexp_replace(invoice_date, ' +', ' '), '%m/%d/%Y %H:%M')
           END AS invoice_date_value,
           CASE WHEN regexp_full_match(unit_price, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
                THEN try_cast(unit_price AS DECIMAL(8, 3)) END AS unit_price_value,
           CASE WHEN regexp_full_match(customer_id, ' *[+-]?[0-9]+ *')
                THEN try_cast(customer_id AS INTEGER) END AS customer_number,
           CASE WHEN length(rtrim(country, ' ')) <= 30 THEN country[:30] END AS country_value,
           [invoice_number, stock_code, detail, quantity, invoice_date, unit_price, customer_id, country] AS texts
    FROM purchase_text
), judged AS (
    SELECT *,
           [name FOR name IN [
               if(stock_code IS NOT NULL AND stock_code_value IS NULL, 'stock_code', NULL),
               if(detail IS NOT NULL AND detail_value IS NULL, 'detail', NULL),
               if(quantity IS NOT NULL AND quantity_value IS NULL, 'quantity', NULL),
               if(invoice_date IS NOT NULL AND invoice_date_value IS NULL, 'invoice_date', NULL),
               if(unit_price IS NOT NULL AND unit_price_value IS NULL, 'unit_price', NULL),
               if(country IS NOT NULL AND country_value IS NULL, 'country', NULL)
           ] IF name IS NOT NULL] AS failed_columns
    FROM converted
)
SELECT *, len(failed_columns) = 0 AS fits,
       list_count(texts) < 8 OR list_has_any(texts, {{missing_markers}}) AS incomplete,
       quantity_value * unit_price_value::DECIMAL(28, 3) AS amount
FROM judged
