SELECT array_to_string(
    [coalesce(replace(replace(replace(replace(v, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), '\N')
     FOR v IN [chart_month, chart_position::VARCHAR, artist, song,
               rtrim(rtrim(indicative_revenue::VARCHAR, '0'), '.'),
               us::VARCHAR, uk::VARCHAR, de::VARCHAR, fr::VARCHAR, ca::VARCHAR, au::VARCHAR]],
    chr(9)) AS line_text
FROM chart
