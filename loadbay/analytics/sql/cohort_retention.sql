WITH lines AS (
    SELECT customer_id, invoice_date,
           date_trunc('month', min(invoice_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM user_purchase
    WHERE customer_id <> '' AND invoice_date IS NOT NULL AND quantity > 0
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, invoice_date::DATE)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS n_active, cohort_size, n_active / cohort_size AS retention
FROM lines JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
