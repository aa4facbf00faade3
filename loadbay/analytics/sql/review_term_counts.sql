WITH numbered AS (SELECT *, row_number() OVER () AS review_no FROM {{review_tokens}}),
uses AS (SELECT review_no, contains(review_str, 'good') AS positive, unnest(terms) AS term FROM numbered)
SELECT term, count(*) AS n_occurrences, count(DISTINCT review_no) AS n_reviews,
       count(DISTINCT review_no) FILTER (positive) AS n_positive_reviews
FROM uses
GROUP BY term
