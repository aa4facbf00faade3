-- Each chart line with its typed values, and the reason and column of its first fault.
WITH cells AS (
    SELECT file_id, line_no, line_text, len(string_split(line_text, chr(9))) AS n_fields,
           unnest(string_split(line_text, chr(9))) AS field,
           generate_subscripts(string_split(line_text, chr(9)), 1) AS place
    FROM chart_line
), decoded AS (
    SELECT *, field <> '\N' AND NOT regexp_full_match(field, '([^\\]|\\[\\tnr])*') AS bad_escape,
           CASE WHEN field <> '\N' THEN array_to_string(
               [replace(replace(replace(piece, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))
                FOR piece IN string_split(field, '\\')], '\') END AS decoded,
           [10, NULL, 100, 100][place] AS length_limit,
           string_split('chart_month, chart_position, artist, song, indicative_revenue, us, uk, de, fr, ca, au', ', ')[place] AS name
    FROM cells
), converted AS (
    SELECT *,
           CASE WHEN length_limit IS NOT NULL
                THEN if(length(rtrim(decoded, ' ')) <= length_limit, decoded[:length_limit], NULL)
                WHEN place = 5
                THEN if(regexp_full_match(decoded, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *'),
                        try_cast(decoded AS DECIMAL(38, 18))::VARCHAR, NULL)
                ELSE if(regexp_full_match(decoded, ' *[+-]?[0-9]+ *'),
                        try_cast(decoded AS INTEGER)::VARCHAR, NULL)
           END AS converted
    FROM decoded
), lines AS (
    SELECT file_id, line_no, line_text, n_fields, list(converted ORDER BY place) AS v,
           arg_min(name, place) FILTER (bad_escape) AS escape_in,
           arg_min(name, place) FILTER (decoded IS NOT NULL AND converted IS NULL) AS value_in
    FROM converted
    GROUP BY ALL
)
SELECT file_id, line_no, line_text,
       CASE WHEN n_fields <> 11 THEN 'field_count'
            WHEN escape_in IS NOT NULL THEN 'bad_escape'
            WHEN value_in IS NOT NULL THEN 'bad_value' END AS reason,
       if(n_fields = 11, coalesce(escape_in, value_in), NULL) AS column_name,
       v[1] AS chart_month, v[2]::INTEGER AS chart_position, v[3] AS artist, v[4] AS song,
       v[5]::DECIMAL(38, 18) AS indicative_revenue, v[6]::INTEGER AS us, v[7]::INTEGER AS uk,
       v[8]::INTEGER AS de, v[9]::INTEGER AS fr, v[10]::INTEGER AS ca, v[11]::INTEGER AS au
FROM lines
