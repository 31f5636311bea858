WITH steps AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE list_bool_and(list_transform(embedding, lambda x: coalesce(isfinite(x), false)))
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM steps q JOIN steps c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER by_score)::INTEGER AS rank, vec_id, score
FROM scores
WINDOW by_score AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 10
