-- The purchase lines, each with its exact amount.
SELECT *, quantity * unit_price::DECIMAL(28, 3) AS amount FROM user_purchase
