SELECT id_review, tokens AS review_token, len(tokens)::INTEGER AS n_tokens FROM {{review_tokens}}
