WITH lines AS (
    SELECT *, date_trunc('month', invoice_date)::DATE AS sales_month
    FROM {{purchase_amounts}}
    WHERE invoice_date IS NOT NULL AND amount IS NOT NULL
)
SELECT ['month_country', 'month', 'country', 'total'][grouping(sales_month, country) + 1] AS grouping_level,
       sales_month, country,
       coalesce(sum(amount) FILTER (quantity > 0), 0) AS sold_amount,
       coalesce(sum(amount) FILTER (quantity < 0), 0) AS returned_amount,
       sum(amount) AS net_amount,
       count(DISTINCT nullif(invoice_number, '')) AS n_invoices,
       count(DISTINCT nullif(customer_id, '')) AS n_customers
FROM lines
GROUP BY CUBE (sales_month, country)
HAVING count(*) > 0
