SELECT market, chart_month,
       row_number() OVER (PARTITION BY market, chart_month ORDER BY min(listed_at), artist, song)::INTEGER AS place,
       artist, song, min(listed_at) AS market_position
FROM chart UNPIVOT (listed_at FOR market IN (us, uk, de, fr, ca, au))
WHERE chart_month IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
GROUP BY market, chart_month, artist, song
QUALIFY place <= 3
