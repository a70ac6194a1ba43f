"""DuckDB SQL equivalents of the archived pages and near-duplicate groups queries."""

ARCHIVED_PAGES = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
               sha256(coalesce(html, '')) AS payload_digest,
               min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
        FROM pages
    )
    SELECT page_id, payload_bytes, payload_digest,
           if(payload_bytes >= 100 AND first_id < page_id, 'revisit', 'response') AS record_type,
           if(record_type = 'revisit', first_id, NULL) AS refers_to
    FROM payloads
"""

NEAR_DUPLICATE_GROUPS = r"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                      'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ),
    sets AS MATERIALIZED (
        SELECT doc_id, list_distinct([
            array_to_string(words[start : start + 2], ' ')
            FOR start IN range(1, greatest(len(words) - 1, 2)) IF len(words) > 0
        ]) AS shingles, len(shingles) AS n_shingles
        FROM texts
    ),
    members AS MATERIALIZED (SELECT doc_id, n_shingles, unnest(shingles) AS shingle FROM sets),
    links AS MATERIALIZED (
        SELECT one.doc_id AS one, other.doc_id AS other
        FROM members AS one JOIN members AS other USING (shingle)
        GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
        HAVING 100 * count(*) >= 85 * (one.n_shingles + other.n_shingles - count(*))
    ),
    reached AS (
        SELECT doc_id, doc_id AS other FROM sets
        UNION
        SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
    )
    SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
    FROM sets JOIN reached USING (doc_id)
    GROUP BY doc_id, n_shingles
"""
