WITH entries AS (
    SELECT *, chart_month[:4]::INTEGER * 12 + chart_month[6:]::INTEGER
                  - dense_rank() OVER (PARTITION BY artist, song ORDER BY chart_month) AS island
    FROM chart
    WHERE artist IS NOT NULL AND song IS NOT NULL AND regexp_full_match(chart_month, '[0-9]{4}-(0[1-9]|1[0-2])')
)
SELECT artist, song, row_number() OVER (PARTITION BY artist, song ORDER BY island)::INTEGER AS run_no,
       min(chart_month) AS first_month, max(chart_month) AS last_month,
       count(DISTINCT chart_month)::INTEGER AS n_months, min(chart_position) AS best_position
FROM entries
GROUP BY artist, song, island
