-- Euclidean length of each embedding and the vector scaled to unit length.
WITH checked AS (
    SELECT vec_id, embedding,
           embedding IS NOT NULL AND len(embedding) > 0
           AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x))) AS ok
    FROM embeddings
), normed AS (
    SELECT vec_id, embedding, ok,
           CASE WHEN ok THEN sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) END AS norm
    FROM checked
)
SELECT vec_id, norm,
       CASE WHEN ok THEN list_transform(embedding, lambda x: (CASE WHEN norm = 0 THEN 0.0 ELSE x::DOUBLE / norm END)::FLOAT) END AS unit
FROM normed
