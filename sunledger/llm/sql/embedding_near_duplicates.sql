WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS id, vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
), usable AS MATERIALIZED (
    SELECT * FROM vectors
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN vector]) AND list_bool_or([x != 0 FOR x IN vector])
), links AS (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.id != b.id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
), reached AS (
    SELECT id, vec_id FROM vectors UNION SELECT other, vec_id FROM reached JOIN links USING (id)
), components AS (
    SELECT id, min(vec_id) AS component_id FROM reached GROUP BY id
)
SELECT vec_id, count(other) AS n_links, component_id, vec_id IS NOT DISTINCT FROM component_id AS kept
FROM vectors JOIN components USING (id) LEFT JOIN links USING (id)
GROUP BY id, vec_id, component_id
