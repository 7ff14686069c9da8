-- The five best inner products of every fiftieth quantized vector, by scoring all pairs (DuckDB).
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT
    query.vec_id AS query_id,
    row_number() OVER (
        PARTITION BY query.vec_id ORDER BY list_dot_product(query.vector, other.vector) DESC, other.vec_id
    )::INT AS rank,
    other.vec_id,
    list_dot_product(query.vector, other.vector)::BIGINT AS score
FROM vectors AS query
JOIN vectors AS other ON query.vec_id != other.vec_id
WHERE query.vec_id % 50 = 0
QUALIFY rank <= 5
