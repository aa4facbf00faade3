-- Each invoice's distinct sold products.
SELECT DISTINCT invoice_number, stock_code
FROM user_purchase
WHERE quantity > 0 AND invoice_number <> '' AND stock_code <> ''
