WITH padded AS (
    -- The defaults follow the record's own fields, so they are found only for omitted columns.
    SELECT file_id,
           len(fields) = len(header) AND list_unique(header) = len(header)
               AND list_has_all(['invoice_number', 'stock_code', 'detail', 'quantity', 'invoice_date',
                                 'unit_price', 'customer_id', 'country'], header) AS well_shaped,
           header || ['invoice_number', 'stock_code', 'detail', 'quantity', 'unit_price', 'customer_id'] AS names,
           fields || ['1', '', '', '0', '1', '1'] AS texts
    FROM {{csv_records}}
    WHERE dataset = 'user_purchase'
), purchase_text AS (
    SELECT file_id, well_shaped,
           texts[list_position(names, 'invoice_number')] AS invoice_number,
           texts[list_position(names, 'stock_code')] AS stock_code,
           texts[list_position(names, 'detail')] AS detail,
           texts[list_position(names, 'quantity')] AS quantity,
           texts[list_position(names, 'invoice_date')] AS invoice_date,
           texts[list_position(names, 'unit_price')] AS unit_price,
           texts[list_position(names, 'customer_id')] AS customer_id,
           texts[list_position(names, 'country')] AS country
    FROM padded
)
SELECT file_id, invoice_number, stock_code_value AS stock_code, detail_value AS detail,
       quantity_value AS quantity, invoice_date_value AS invoice_date,
       unit_price_value AS unit_price, customer_id, country_value AS country
FROM {{purchase_values}}
QUALIFY bool_and(well_shaped AND fits) OVER (PARTITION BY file_id)
