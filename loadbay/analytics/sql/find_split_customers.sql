SELECT regexp_extract(customer_id, '^ *0*(\d+)(\.0*)? *$', 1) AS plain_id, count(*) AS n_spellings,
       sum(n_purchase_lines)::BIGINT AS n_purchase_lines, sum(amount_spent) AS amount_spent,
       sum(review_count)::BIGINT AS review_count, sum(review_score)::BIGINT AS review_score
FROM {{customer_behavior_metric}}
WHERE regexp_full_match(customer_id, ' *\d+(\.0*)? *')
GROUP BY plain_id
HAVING count(*) > 1
