-- Each raw file with its records, its header, and whether its quoting is broken.
WITH bare AS (
    SELECT file_id, dataset, regexp_replace(file_text, '^\x{FEFF}', '') AS body FROM raw_file
), judged AS (
    SELECT *, NOT regexp_full_match(
        body, '("([^"]|"")*"|[^",\r\n]*)((,|\r?\n)("([^"]|"")*"|[^",\r\n]*))*') AS broken
    FROM bare
), split AS (
    SELECT file_id, dataset, broken,
           [[CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE nullif(field, '') END
             FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
            FOR record IN regexp_extract_all(if(broken, '', body), '(?:[^"\r\n]|"[^"]*")+')] AS records
    FROM judged
)
SELECT *, [coalesce(name, '') FOR name IN records[1]] AS header FROM split
