WITH RECURSIVE codes AS (
    SELECT DISTINCT stock_code,
           nullif(translate(trim(detail, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
               AS description
    FROM user_purchase
    WHERE stock_code <> '' AND unit_price > 0
), links AS (
    SELECT DISTINCT a.stock_code AS one, b.stock_code AS other FROM codes AS a JOIN codes AS b USING (description)
), reached(stock_code, relative_code) AS (
    SELECT DISTINCT stock_code, stock_code FROM codes
    UNION
    SELECT stock_code, other FROM reached JOIN links ON relative_code = one
)
SELECT stock_code, min(relative_code) AS family_code, count(*) AS family_size FROM reached GROUP BY stock_code
