SELECT nullif(cid, '') AS cid, if(contains(review_str, 'good'), 1, 0) AS is_positive,
       nullif(id_review, '') AS review_id, arrived_at
FROM movie_review
