-- Every pair of vectors of one label is compared, which the graph search equals only where its recall is complete.
WITH RECURSIVE vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings WHERE vec_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY label DESC NULLS LAST, embedding DESC NULLS LAST) = 1
), usable AS MATERIALIZED (
    SELECT * FROM vectors
    WHERE list_bool_and([coalesce(isfinite(part), false) FOR part IN vector])
      AND list_bool_or([part <> 0 FOR part IN vector])
), links AS (
    SELECT one.vec_id AS a, other.vec_id AS b
    FROM usable one JOIN usable other ON one.label = other.label AND len(one.vector) = len(other.vector)
    WHERE a <> b AND list_cosine_similarity(one.vector, other.vector) >= 0.93
), reached(vec_id, reaches) AS (
    SELECT vec_id, vec_id FROM vectors
    UNION SELECT b, reaches FROM reached JOIN links ON a = vec_id WHERE reaches < b
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, min(reaches) AS component_id,
       vec_id = min(reaches) AS kept
FROM reached GROUP BY vec_id
