SELECT row_number() OVER (
           ORDER BY invoice_date, invoice_number, stock_code, detail, quantity, unit_price, customer_id, country
       )::INTEGER AS row_no, *
FROM user_purchase
QUALIFY row_no <= 5
