WITH delays AS (
    SELECT arrived_at::DATE AS arrival_date,
           date_diff('minute', invoice_date_value, date_trunc('minute', arrived_at)) AS delay
    FROM {{checked_purchases}}
)
SELECT arrival_date, count(*) AS n_rows, count(*) - count(delay) AS n_undated,
       count(*) FILTER (delay < 0) AS n_future, count(*) FILTER (delay > 10080) AS n_late,
       list_sort(list(delay))[(count(delay) + 1) // 2] AS median_delay_minutes,
       max(delay) AS max_delay_minutes
FROM delays
GROUP BY arrival_date
