-- Each review with its tokens, and with its terms: the tokens that are not empty or stop words.
WITH split AS (
    SELECT *, (SELECT coalesce(list(lower(word)), []) FROM stop_word) AS stop_words,
           CASE WHEN review_str = '' THEN ['']
                WHEN regexp_full_match(review_str, '[ \t\n\x0B\f\r]+') THEN []
                ELSE regexp_split_to_array(
                    regexp_replace(lower(review_str), '[ \t\n\x0B\f\r]+\z', ''), '[ \t\n\x0B\f\r]')
           END AS tokens
    FROM movie_review
)
SELECT * EXCLUDE (stop_words),
       [t FOR t IN tokens IF NOT list_contains(stop_words, t)] AS filtered,
       [t FOR t IN tokens IF t <> '' AND NOT list_contains(stop_words, t)] AS terms
FROM split
