"""Reference DuckDB SQL for two jobs. The queries compare all pairs by brute force to verify results independently."""

SIMILAR_DOCUMENT_CLASSES = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, shingle
    FROM (
        SELECT doc_id, unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))])
        FROM words
        WHERE len(words) > 0
    ) AS listed(doc_id, shingle)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (SELECT a.doc_id, b.doc_id, count(*) FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
        AS pairs(a, b, shared)
    JOIN sizes of_a ON of_a.doc_id = a
    JOIN sizes of_b ON of_b.doc_id = b
    WHERE 100 * shared >= 90 * (of_a.n_shingles + of_b.n_shingles - shared)
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reachable USING (doc_id)
GROUP BY ALL
"""

HIGHEST_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, entry.vec_id, list_dot_product(query.vector, entry.vector)::BIGINT AS score
    FROM vectors query JOIN vectors entry ON query.vec_id != entry.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""
