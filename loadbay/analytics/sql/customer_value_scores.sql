WITH customers AS (
    SELECT customer_id,
           (max(max(invoice_date::DATE)) OVER () - max(invoice_date::DATE))::INTEGER AS recency_days,
           count(DISTINCT invoice_date::DATE) AS frequency, sum(amount) AS monetary
    FROM {{purchase_amounts}}
    WHERE customer_id <> '' AND invoice_date IS NOT NULL AND quantity > 0 AND unit_price > 0
    GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM customers
