-- BM25 for the terms heap, buffer and network.
WITH
texts AS (
    SELECT doc_id, entry_index, cve, regexp_extract_all(
        concat_ws(' ', e.Title.Value, list_aggregate([n.Value FOR n IN e.Notes], 'string_agg', ' ')), '[A-Za-z0-9]+'
    ) AS tokens
    FROM entries WHERE is_current
),
hits AS (
    SELECT doc_id, entry_index, cve, size, count(*) AS f, count(*) OVER (PARTITION BY lower(token)) AS n
    FROM (SELECT * EXCLUDE (tokens), len(tokens) AS size, unnest(tokens) AS token FROM texts)
    WHERE lower(token) IN ('heap', 'buffer', 'network')
    GROUP BY doc_id, entry_index, cve, size, lower(token)
)
SELECT doc_id, entry_index, cve, count(*)::INT AS matched_terms, sum(
    ln(1 + ((SELECT count(*) FROM texts) - n + 0.5) / (n + 0.5))
    * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * size / (SELECT avg(len(tokens)) FROM texts)))
) AS relevance
FROM hits
GROUP BY doc_id, entry_index, cve
