"""DuckDB reference queries used in tests to validate the results expressible in plain SQL."""

WARC_REVISITS = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), compared AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload_digest) AS original,
           payload_bytes >= 1000 AND page_id IS DISTINCT FROM original AS is_revisit
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN original END AS refers_to
FROM compared
"""

JACCARD_COMPONENTS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(w[i:i + 3], ' ')
        FOR i IN range(1, 1 + greatest(len(w) - 3, least(len(w), 1)))
    ]) AS shingles
    FROM words
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets
JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""
