"""DuckDB SQL reference queries for the corpus jobs, covering the logic that SQL can express.

The queries favour clarity over scalability and share no logic with the Spark jobs.
"""

ARCHIVE_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
originals AS (
    SELECT *,
        if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS first
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(page_id IS DISTINCT FROM first, 'revisit', 'response') AS record_type,
    if(page_id IS DISTINCT FROM first, first, NULL) AS refers_to
FROM originals
"""

DEDUP_DOCUMENTS = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

DEDUP_LINES = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
),
lines AS (
    SELECT row, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
),
common AS (
    SELECT key, max(doc_id) AS owner FROM keyed
    WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT [doc_id]) >= 5
),
judged AS (
    SELECT *, common.key IS NOT NULL AND doc_id IS DISTINCT FROM owner AS goes
    FROM keyed LEFT JOIN common ON keyed.key = common.key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY row, doc_id
"""

DEDUP_EMBEDDINGS = """
WITH RECURSIVE vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_count(embedding) = len(embedding)
        AND list_bool_and([isfinite(x) FOR x IN embedding])
        AND list_bool_or([x != 0 FOR x IN embedding])
),
links AS (
    SELECT a.vec_id, b.vec_id AS other FROM vectors a JOIN vectors b USING (label)
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
),
reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION SELECT reached.vec_id, links.other FROM reached JOIN links ON reached.other = links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""

UNIGRAM_SCORES = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id,
        crc32(doc_id::VARCHAR) % 7 IS NOT DISTINCT FROM 2 AS held_out,
        translate(
            coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS text
    FROM documents
),
tokens AS (
    SELECT row, doc_id, held_out,
        unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), ' end')) AS token
    FROM texts
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS words FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (train_tokens + words + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY row, doc_id, held_out, train_tokens
"""
"""All ``score_documents`` columns except ``score``. Requires a ``crc32`` UDF for strings."""
