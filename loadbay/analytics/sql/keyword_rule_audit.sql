WITH verdicts AS (
    SELECT liked, unnest(['substring', 'any_case', 'token']) AS rule_name,
           coalesce(unnest([contains(review_str, 'good'), contains(lower(review_str), 'good'),
                            list_contains(tokens, 'good')]), false) AS flagged
    FROM {{review_tokens}} LEFT JOIN review_label USING (id_review)
)
SELECT rule_name, count(*) FILTER (flagged) AS n_flagged,
       count(*) FILTER (flagged AND liked) AS true_positive,
       count(*) FILTER (flagged AND NOT liked) AS false_positive,
       count(*) FILTER (NOT flagged AND liked) AS false_negative,
       count(*) FILTER (NOT flagged AND NOT liked) AS true_negative
FROM (VALUES ('substring'), ('any_case'), ('token')) AS rules(rule_name) LEFT JOIN verdicts USING (rule_name)
GROUP BY rule_name
