"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS MATERIALIZED (
    SELECT side, id, row_number() OVER () AS serial, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), lengths AS (
    SELECT DISTINCT least(len(words), 10) AS n FROM split WHERE side = 'item' AND len(words) > 0
), windows AS MATERIALIZED (
    SELECT side, id, serial, n, unnest(range(len(words) - n + 1)) AS start,
           unnest([array_to_string(words[i + 1 : i + n], ' ') FOR i IN range(len(words) - n + 1)]) AS passage
    FROM split, lengths
    WHERE side = 'document' OR n = least(len(words), 10)
), hit_words AS (
    SELECT found.serial, item.id AS item_id, unnest(range(found.start, found.start + found.n)) AS word
    FROM windows AS found JOIN windows AS item USING (passage)
    WHERE found.side = 'document' AND item.side = 'item'
), hits AS (
    SELECT serial, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM hit_words GROUP BY serial
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.serial IS NOT NULL AS contaminated
FROM split LEFT JOIN hits ON split.serial = hits.serial
WHERE side = 'document'
"""

EMBEDDING_COMPONENTS = """
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
), comparable AS MATERIALIZED (
    SELECT * FROM vectors
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x <> 0]) > 0
), links AS MATERIALIZED (
    SELECT one.serial, other.serial AS neighbour
    FROM comparable AS one JOIN comparable AS other ON one.label = other.label AND len(one.vector) = len(other.vector)
    WHERE one.serial <> other.serial AND list_cosine_similarity(one.vector, other.vector) >= 0.98
), reached(serial, origin) AS (
    SELECT serial, vec_id FROM vectors UNION SELECT neighbour, origin FROM reached JOIN links USING (serial)
), components AS (
    SELECT serial, min(origin) AS component_id FROM reached GROUP BY serial
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.serial = vectors.serial) AS n_links, component_id,
       vec_id IS NOT DISTINCT FROM component_id AS kept
FROM vectors JOIN components USING (serial)
"""
