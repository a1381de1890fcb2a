-- For every indexed embedding, the three best matches by class bonus plus cosine similarity.
WITH checked AS (
    SELECT vec_id, label, embedding,
           embedding IS NOT NULL AND len(embedding) > 0
           AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x))) AS ok
    FROM embeddings
), normed AS (
    SELECT vec_id, label, embedding,
           sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) AS norm
    FROM checked WHERE ok AND label IS NOT NULL
), idx AS (
    SELECT vec_id AS id, CAST(label + 1 AS DOUBLE) AS cls,
           list_transform(embedding, lambda x: (CASE WHEN norm = 0 THEN 0.0 ELSE x::DOUBLE / norm END)::FLOAT) AS v
    FROM normed
), scored AS (
    SELECT q.id AS query_id, c.id AS candidate_id,
           CASE WHEN q.cls = c.cls THEN 1.0 ELSE 0.0 END
           + list_sum(list_transform(list_zip(q.v, c.v), lambda p: p[1]::DOUBLE * p[2]::DOUBLE)) AS score
    FROM idx q JOIN idx c ON len(q.v) = len(c.v)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, candidate_id) AS rank FROM scored
)
SELECT query_id, CAST(rank AS INTEGER) AS rank, candidate_id, score FROM ranked WHERE rank <= 3
