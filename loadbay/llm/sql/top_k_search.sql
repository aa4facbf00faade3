WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * CAST(x AS DOUBLE))) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT asked.vec_id AS query_id,
           offered.vec_id,
           CAST(list_inner_product(asked.vector, offered.vector) AS BIGINT) AS score
    FROM vectors AS asked JOIN vectors AS offered ON asked.vec_id != offered.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
       vec_id,
       score
FROM scores
QUALIFY rank <= 5
