SELECT artist, count(*) AS n_entries, count(DISTINCT song) AS n_songs, count(DISTINCT chart_month) AS n_months,
       min(chart_position) AS best_position, coalesce(sum(indicative_revenue), 0) AS total_revenue,
       rank() OVER (ORDER BY total_revenue DESC) AS revenue_rank
FROM chart
WHERE artist IS NOT NULL
GROUP BY artist
