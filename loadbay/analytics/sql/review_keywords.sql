WITH latest AS (
    SELECT id_review AS review_id, terms
    FROM {{review_tokens}}
    WHERE id_review <> '' AND review_str IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_review ORDER BY arrived_at DESC, review_str DESC) = 1
), scored AS (
    SELECT review_id, term,
           count(*) * ln(((SELECT count(*) FROM latest) + 1) / (count(*) OVER (PARTITION BY term) + 1)) AS score
    FROM (SELECT review_id, unnest(terms) AS term FROM latest)
    GROUP BY review_id, term
)
SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY score DESC, term) <= 5
