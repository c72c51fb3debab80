"""Brute-force DuckDB reference queries that define the expected results of the text queries."""

_LOWERCASE_TEXT = """translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
    WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
    items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
    windows AS (
        SELECT DISTINCT item_id, least(len(words), 10) AS width,
            unnest([array_to_string(words[i:i + 9], ' ')
                FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS passage
        FROM items WHERE len(words) > 0),
    stretches AS (
        SELECT doc_id, width, unnest(generate_series(1, len(words) - width + 1)) AS first_word,
            unnest([array_to_string(words[i:i + width - 1], ' ')
                FOR i IN generate_series(1, len(words) - width + 1)]) AS passage
        FROM docs, (SELECT DISTINCT width FROM windows)),
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item,
            unnest(range(first_word, first_word + width)) AS word
        FROM stretches JOIN windows USING (width, passage)),
    found AS (
        SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
            string_agg(DISTINCT item, ',' ORDER BY item) AS items
        FROM hits GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
        coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
        found.n_hit IS NOT NULL AS contaminated
    FROM docs LEFT JOIN found USING (doc_id)"""

JACCARD_COMPONENTS = rf"""
    WITH RECURSIVE docs AS (
        SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 2], ' ')
            FOR i IN generate_series(1, greatest(len(words) - 2, 1))]) AS shingle
        FROM docs WHERE len(words) > 0),
    sizes AS (
        SELECT doc_id, count(shingle) AS n FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY 1),
    shared AS (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
    links AS (
        SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * common >= 90 * (x.n + y.n - common)),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM docs
        UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
    SELECT doc_id, n AS n_shingles, min(other) AS component_id, count(*) AS group_size
    FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n"""
