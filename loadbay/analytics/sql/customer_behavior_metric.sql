WITH bought AS (
    SELECT customer_id, count(*) AS n_lines, sum(amount) AS amount
    FROM {{purchase_amounts}} WHERE customer_id <> '' GROUP BY customer_id
), reviewed AS (
    SELECT cid AS customer_id, count(*) AS n_reviews, count(*) FILTER (contains(review_str, 'good')) AS score
    FROM movie_review WHERE cid <> '' GROUP BY cid
)
SELECT customer_id, coalesce(n_lines, 0) AS n_purchase_lines, coalesce(amount, 0) AS amount_spent,
       coalesce(n_reviews, 0) AS review_count, coalesce(score, 0) AS review_score
FROM bought FULL JOIN reviewed USING (customer_id)
