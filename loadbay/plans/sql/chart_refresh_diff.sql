WITH delivered AS (
    SELECT chart_month, chart_position, artist, song, indicative_revenue, us, uk, de, fr, ca, au
    FROM {{checked_chart_lines}}
    WHERE reason IS NULL
), sides AS (
    SELECT *, false AS is_new FROM chart WHERE chart_month IN (SELECT chart_month FROM delivered)
    UNION ALL
    SELECT *, true FROM delivered WHERE chart_month IN (SELECT chart_month FROM chart)
)
SELECT * EXCLUDE (is_new), count(*) FILTER (NOT is_new) AS n_old, count(*) FILTER (is_new) AS n_new
FROM sides
GROUP BY ALL
HAVING n_old <> n_new
