"""What some corpus queries return, stated in the plainest DuckDB SQL. Tests compare the two; no job runs these."""

NEAR_DUPLICATE_COMPONENTS = r"""
    WITH RECURSIVE
    words AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS w
        FROM documents),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id,
               unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS shingle
        FROM words WHERE len(w) > 0),
    sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    links AS MATERIALIZED (
        SELECT one, other
        FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
              FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
        JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared >= 75 * (a.n + b.n - shared)),
    reach AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION
        SELECT doc_id, other FROM reach JOIN links ON one = reached)
    SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
    FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n"""

ARCHIVED_RECORDS = """
    SELECT page_id, payload_bytes, payload_digest,
           if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
    FROM (SELECT *, if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL)
                    AS refers_to
          FROM (SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
                       sha256(coalesce(html, '')) AS payload_digest
                FROM pages))"""
