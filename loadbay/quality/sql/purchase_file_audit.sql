SELECT file_id, min(arrived_at) AS arrived_at, count(*) AS n_rows,
       count(*) FILTER (incomplete) AS n_incomplete,
       count(*) FILTER (coalesce(customer_id, '') = '') AS n_without_customer,
       count(*) FILTER (NOT fits) AS n_unfit, count(*) - count(DISTINCT texts) AS n_repeats,
       coalesce(sum(amount) FILTER (fits), 0) AS amount
FROM {{checked_purchases}}
GROUP BY file_id
