"""DuckDB reference queries for the runs' exact columns, over tables of the same names."""

BASE_LICENSE_NOTICES = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded
), places AS (
    SELECT doc_id, place, CASE
        WHEN word || ' ' || lead(word) OVER text = 'cc by' THEN 'cc-by'
        ELSE CASE word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text
            WHEN 'general public license' THEN 'gpl'
            WHEN 'all rights reserved' THEN 'reserved' END
        END AS label
    FROM numbered WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""

DOCUMENT_AND_SOURCE_SIZES = r"""
SELECT doc_id, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size,
    (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents
"""

EXACT_NEAREST_EMBEDDINGS = """
SELECT query.vec_id AS query_id, other.vec_id,
    list_dot_product(query.embedding::DOUBLE[], other.embedding::DOUBLE[]) AS score
FROM embeddings AS query JOIN embeddings AS other ON query.vec_id <> other.vec_id
WHERE query.vec_id % 20 = 0
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY score DESC, other.vec_id) <= 20
"""
