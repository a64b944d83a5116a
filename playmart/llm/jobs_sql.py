"""DuckDB reference queries for the jobs in :mod:`playmart.llm.jobs` that can be expressed in SQL."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATE_GROUPS = f"""
WITH normalised AS (SELECT doc_id, {_LOWERED} AS text FROM documents)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY text)
"""

# Omits the last score column, which requires the fitted model. DuckDB has no CRC-32 function, so a
# ``folds`` table must identify the held-out documents.
ADD_ONE_SCORES = rf"""
WITH tokens AS (
    SELECT doc_id, held_out,
           unnest(list_append(regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""

DOCUMENTS_WITHOUT_REPEATED_LINES = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts)))::INT AS place FROM split
), filled AS (
    SELECT doc_id, place, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS body
    FROM lines WHERE body <> ''
), windows AS (
    SELECT doc_id, place AS opening, lead(place, 2) OVER in_order AS closing,
           [body, lead(body) OVER in_order, lead(body, 2) OVER in_order] AS bodies
    FROM filled WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    FROM windows WHERE closing IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bodies ORDER BY doc_id, opening) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(opening, closing + 1))::INT AS place, true AS gone FROM repeats
), runs AS (
    SELECT doc_id, place, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run FROM removed
), spans AS (
    SELECT doc_id, list(span ORDER BY span) AS spans
    FROM (SELECT doc_id, {'first': min(place), 'last': max(place)} AS span FROM runs GROUP BY doc_id, run)
    GROUP BY doc_id
), rebuilt AS (
    SELECT doc_id, count(*)::INT AS n_lines, count(gone)::INT AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (gone IS NULL), '') AS shortened
    FROM lines LEFT JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, if(text IS NULL, NULL, shortened) AS text, lang, source,
       if(text IS NULL, NULL, length(shortened)) AS n_chars,
       n_lines, n_removed, coalesce(spans, []) AS removed_spans
FROM documents JOIN rebuilt USING (doc_id) LEFT JOIN spans USING (doc_id)
"""
