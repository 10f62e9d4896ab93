WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id, list_inner_product(asking.vector, other.vector)::BIGINT AS score
    FROM vectors asking JOIN vectors other ON other.vec_id <> asking.vec_id
    WHERE asking.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
