WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
),
terms AS (
    SELECT kind,
           id,
           unnest(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
           )) AS term
    FROM texts
    WHERE id IS NOT NULL
),
corpus AS (
    SELECT count(DISTINCT id) AS n_documents, count(*) AS n_terms FROM terms WHERE kind = 'document'
),
postings AS (
    SELECT id AS doc_id,
           term,
           count(*) AS tf,
           sum(count(*)) OVER (PARTITION BY id) AS n,
           count(*) OVER (PARTITION BY term) AS df
    FROM terms
    WHERE kind = 'document'
    GROUP BY id, term
),
scores AS (
    SELECT item_id,
           doc_id,
           CAST(sum(
               CAST(floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1))) AS BIGINT)
               * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * n_documents) // n_terms)))
           ) AS BIGINT) AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM terms WHERE kind = 'item') JOIN postings USING (term), corpus
    GROUP BY item_id, doc_id
)
SELECT item_id,
       CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank,
       doc_id,
       score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
