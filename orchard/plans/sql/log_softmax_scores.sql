-- Log-probabilities of each row of raw class scores, and the 1-based index of the largest score.
WITH checked AS (
    SELECT vec_id, list_transform(embedding, lambda x: x::DOUBLE) AS s,
           embedding IS NOT NULL AND len(embedding) > 0
           AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x))) AS ok
    FROM embeddings
), stats AS (
    SELECT vec_id, s, ok, list_max(s) AS m FROM checked
), lz AS (
    SELECT vec_id, s, ok, m, ln(list_sum(list_transform(s, lambda x: exp(x - m)))) AS log_z FROM stats
)
SELECT vec_id,
       CASE WHEN ok THEN list_transform(s, lambda x: x - m - log_z) END AS log_probs,
       CASE WHEN ok THEN CAST(list_position(s, m) AS INTEGER) END AS predicted_class
FROM lz
