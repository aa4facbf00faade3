SELECT arrived_at::DATE AS arrival_date, count(DISTINCT file_id) AS n_files,
       count(*) FILTER (fits) AS n_loaded, count(*) FILTER (NOT fits) AS n_quarantined,
       coalesce(sum(amount) FILTER (fits), 0) AS amount
FROM {{checked_purchases}}
GROUP BY ALL
