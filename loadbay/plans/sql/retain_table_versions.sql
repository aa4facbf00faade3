WITH loaded AS (
    SELECT count(*) AS n, coalesce(sum(amount), 0) AS amount FROM {{purchase_amounts}}
), fitting AS (
    SELECT count(*) AS n, coalesce(sum(amount), 0) AS amount FROM {{checked_purchases}} WHERE fits
), steps (step_no, step_name, n_versions) AS (
    VALUES (1, 'load', 1), (2, 'refresh', 2), (3, 'finish_read', 2), (4, 'undo', 2), (5, 'clean_up', 1)
)
SELECT step_no, step_name,
       if(step_name = 'refresh' AND fitting.n > 0, fitting.n, loaded.n) AS total_rows,
       if(step_name = 'refresh' AND fitting.n > 0, fitting.amount, loaded.amount) AS amount,
       n_versions
FROM steps, loaded, fitting
