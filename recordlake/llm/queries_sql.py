"""Brute-force DuckDB reference queries, used to test the corpus queries that can be expressed in SQL."""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
), hashed AS (
    SELECT *, CAST(CAST(unhex(sha1(payload)) AS BIT) AS VARCHAR) AS bits FROM payloads
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + CAST('0b' || substr(bits, place, 5) AS INTEGER)]
           FOR place IN range(1, 160, 5)
       ], '') AS payload_digest,
       IF(page_id = response_id, 'response', 'revisit') AS record_type,
       nullif(response_id, page_id) AS refers_to
FROM hashed
"""

EMBEDDING_NEAR_DUPLICATES_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other_id
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98
), reached(vec_id, other_id) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.other_id FROM reached JOIN links ON links.vec_id = reached.other_id
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other_id) AS component_id,
       vec_id = min(other_id) AS kept
FROM reached
GROUP BY vec_id
"""
