SELECT id_review, filtered AS filtered_review, (len(tokens) - len(filtered))::INTEGER AS n_removed
FROM {{review_tokens}}
