"""DuckDB equivalents of the queries in `ledgerflow.llm.queries` that can be expressed in SQL."""

ARCHIVED_PAGES = """
WITH digested AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY html) AS keeper,
        payload_bytes >= 1000 AND page_id < keeper AS is_revisit
    FROM pages)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN is_revisit THEN keeper END AS refers_to
FROM digested
"""

_WORDS_SQL = r"regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words"
_SHINGLES_SQL = """unnest([array_to_string(words[n : n + width - 1], ' ')
    FOR n IN range(1, len(words) - width + 2)]) AS shingle"""

BENCHMARK_LEAKS = f"""
WITH items AS (SELECT DISTINCT item_id, text, {_WORDS_SQL}, least(len(words), 5) AS width
    FROM benchmark),
wanted AS (SELECT *, count(*) OVER (PARTITION BY item_id, text) AS size
    FROM (SELECT DISTINCT item_id, text, {_SHINGLES_SQL} FROM items WHERE width > 0)),
held AS (SELECT DISTINCT doc_id, {_SHINGLES_SQL}
    FROM (SELECT doc_id, {_WORDS_SQL} FROM documents), (SELECT DISTINCT width FROM items)),
leaks AS (SELECT doc_id, item_id, count(*) / size AS share FROM held JOIN wanted USING (shingle)
    GROUP BY doc_id, item_id, text, size HAVING share >= 0.8)
SELECT doc_id, count(share) > 0 AS contaminated, coalesce(max(share), 0) AS containment,
    coalesce(list(item_id ORDER BY item_id NULLS FIRST) FILTER (share > 0), []) AS item_ids
FROM documents LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id
"""
