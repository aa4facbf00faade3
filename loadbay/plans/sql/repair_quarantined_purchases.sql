WITH unfit AS (
    SELECT file_id, invoice_number, stock_code, detail, customer_id, country,
           [if(list_contains(markers, bare), NULL, translate(bare, '０１２３４５６７８９', '0123456789'))
            FOR bare IN [regexp_replace(delivered, '^[\s\x0B]+|[\s\x0B]+$', '', 'g')
                         FOR delivered IN [quantity, invoice_date, unit_price]]] AS plain
    FROM {{checked_purchases}}, {{missing_markers}} AS listed(markers)
    WHERE NOT fits
), purchase_text AS (
    SELECT * EXCLUDE (plain),
           regexp_replace(plain[1], '^([+-]?\d+)\.0*$', '\1') AS quantity,
           regexp_replace(regexp_replace(plain[2], '^(\d{4})-(\d\d)-(\d\d)[ T]', '\2/\3/\1 '),
                          '( \d\d?:\d\d):00$', '\1') AS invoice_date,
           regexp_replace(plain[3], '^([+-]?\d+),(\d\d?)$', '\1.\2') AS unit_price
    FROM unfit
)
SELECT file_id, invoice_number, stock_code_value AS stock_code, detail_value AS detail,
       quantity_value AS quantity, invoice_date_value AS invoice_date, unit_price_value AS unit_price,
       customer_id, country_value AS country
FROM {{purchase_values}}
WHERE fits
