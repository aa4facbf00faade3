SELECT country,
       row_number() OVER (PARTITION BY country ORDER BY sum(amount) DESC, stock_code)::INTEGER AS product_rank,
       stock_code, sum(amount) AS net_amount, sum(quantity)::BIGINT AS net_quantity
FROM {{purchase_amounts}}
WHERE country IS NOT NULL AND stock_code IS NOT NULL AND amount IS NOT NULL
GROUP BY country, stock_code
QUALIFY product_rank <= 10
