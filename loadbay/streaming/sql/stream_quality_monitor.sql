SELECT arrived_at::DATE - days_in::INTEGER AS window_start, count(*) AS n_rows,
       count(*) FILTER (incomplete) AS n_incomplete, count(*) FILTER (NOT fits) AS n_unfit,
       n_unfit / n_rows AS unfit_share
FROM (SELECT *, unnest(range(7)) AS days_in FROM {{checked_purchases}})
GROUP BY window_start
