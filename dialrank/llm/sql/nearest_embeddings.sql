WITH vectors AS (
    SELECT vec_id, [CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           [pair[1] * pair[2] FOR pair IN list_zip(query.weights, other.weights)] AS products,
           CAST(coalesce(list_sum(products), 0) AS BIGINT) AS score
    FROM vectors AS query
    JOIN vectors AS other ON other.vec_id <> query.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
