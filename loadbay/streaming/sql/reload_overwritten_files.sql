WITH purchase_text AS {{purchases_by_position}},
checked AS {{purchase_values}},
latest AS (
    SELECT object_name, file_id
    FROM raw_file JOIN (SELECT file_id, broken FROM {{csv_headers}}) USING (file_id)
    WHERE dataset = 'user_purchase' AND NOT broken
          AND file_id NOT IN (SELECT file_id FROM checked WHERE n_fields <> 8 OR NOT fits)
    QUALIFY row_number() OVER (PARTITION BY object_name ORDER BY arrived_at DESC, file_id DESC) = 1
)
SELECT object_name, file_id, invoice_number, stock_code_value AS stock_code, detail_value AS detail,
       quantity_value AS quantity, invoice_date_value AS invoice_date,
       unit_price_value AS unit_price, customer_id, country_value AS country
FROM latest JOIN checked USING (file_id)
