SELECT id_review AS review_id, cid, if(contains(review_str, 'good'), 1, 0) AS is_positive,
       arrived_at AS updated_at
FROM movie_review
WHERE id_review <> ''
QUALIFY row_number() OVER (
    PARTITION BY id_review ORDER BY arrived_at DESC, review_str DESC NULLS LAST, cid DESC NULLS LAST) = 1
