"""Brute-force reference implementations of the exact queries, in DuckDB SQL."""

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.steps, v.steps)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 100 = 0 AND q.vec_id != v.vec_id
)
SELECT
    query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id,
    score
FROM scored
QUALIFY rank <= 10
"""

NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        if(len(words) < 2, words, [words[n] || ' ' || words[n + 1] FOR n IN range(1, len(words))])
    ) AS shingle
    FROM texts
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles x JOIN shingles y USING (shingle)
        GROUP BY ALL
    ) JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 80 * (x.n_shingles + y.n_shingles - common)
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""

EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH digested AS (
    SELECT
        doc_id,
        length(coalesce(text, '')) AS characters,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT
    doc_id,
    first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY characters DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY text_sha256) AS group_size,
    doc_id = keep_id AS kept,
    text_sha256
FROM digested
"""

BENCHMARK_MATCHES_SQL = r"""
WITH texts AS (
    SELECT true AS is_document, doc_id AS id, text FROM documents
    UNION ALL
    SELECT false, item_id, text FROM benchmark
), counts AS MATERIALIZED (
    SELECT is_document, id, term, count(*) AS tf
    FROM (
        SELECT is_document, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM texts
    )
    GROUP BY ALL
), postings AS (
    SELECT
        id AS doc_id,
        term,
        tf,
        floor(1000 * ln((2 * corpus.n + 2) / (2 * count(*) OVER (PARTITION BY term) + 1))) AS w,
        25 + (75 * sum(tf) OVER (PARTITION BY id) * corpus.n) // corpus.l AS m
    FROM counts, (SELECT count(DISTINCT id) AS n, sum(tf) AS l FROM counts WHERE is_document) corpus
    WHERE is_document
), scored AS (
    SELECT
        item.id AS item_id,
        doc_id,
        sum(item.tf * w::BIGINT * ((1000000000 * p.tf) // (1000 * p.tf + 8 * m)))::BIGINT AS score
    FROM counts item JOIN postings p ON item.term = p.term AND NOT item.is_document
    GROUP BY ALL
)
SELECT
    item_id,
    row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id,
    score
FROM scored
WHERE score > 0
QUALIFY rank <= 10
"""

SOURCE_DIVERGENCES_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, text FROM documents
), words AS MATERIALIZED (
    SELECT doc_id, lang, source, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), kept AS (
    SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT doc_id) >= 3
), of_lang AS (
    SELECT lang, term, 1 + 1000000000 * (n + 1) // sum(n + 1) OVER (PARTITION BY lang) AS q
    FROM kept
), of_source AS MATERIALIZED (
    SELECT lang, source, term, n, q,
        1 + 1000000000 * smoothed // sum(smoothed) OVER (PARTITION BY lang, source) AS p
    FROM (
        SELECT *, coalesce(n, 0) + 1 AS smoothed
        FROM sources JOIN of_lang USING (lang)
        LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM words GROUP BY ALL)
            USING (lang, source, term)
    )
), parts AS (
    SELECT own.lang, own.source, 'pair' AS part, other.source AS item,
        coalesce(sum((a.p - b.p) * (a.p - b.p) // b.p), 0) AS value
    FROM sources own JOIN sources other ON own.lang = other.lang AND own.source != other.source
    LEFT JOIN of_source a ON a.lang = own.lang AND a.source = own.source
    LEFT JOIN of_source b ON b.lang = own.lang AND b.source = other.source AND b.term = a.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM of_source WHERE p > q AND n > 0
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM parts
QUALIFY part = 'pair' OR rank <= 200
"""
