WITH judged AS (
    SELECT *, coalesce(http_status = 200 AND response_body IS NOT NULL AND object_name <> '', false) AS ok
    FROM download
), ranked AS (
    SELECT *, ok AND row_number() OVER (
        PARTITION BY object_name, ok ORDER BY fetched_at DESC, download_id DESC) = 1 AS landed
    FROM judged
)
SELECT download_id, object_name,
       CASE WHEN landed THEN 'landed' WHEN ok THEN 'superseded' ELSE 'failed' END AS outcome,
       if(landed, strlen(response_body), NULL) AS n_bytes,
       if(landed, sha256(response_body), NULL) AS sha256
FROM ranked
