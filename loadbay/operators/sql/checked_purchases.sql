-- The raw purchase records, checked against the purchase table.
WITH purchase_text AS (SELECT * FROM user_purchase_raw)
SELECT * FROM {{purchase_values}}
