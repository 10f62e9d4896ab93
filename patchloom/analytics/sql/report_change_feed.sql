-- Each copy's report rows counted up, and those of the copy before it counted down.
WITH
documents AS (SELECT *, doc_id AS copy_id, 'Windows' AS family FROM archive),
rules AS (SELECT true AS by_cve, true AS dedupe),
pairs AS (
    SELECT
        doc_id, lag(doc_id) OVER (PARTITION BY feed_id, doc_key ORDER BY fetched_at, doc_id) AS previous_doc_id, feed_id
    FROM bulletins
    QUALIFY previous_doc_id IS NOT NULL
),
$report_relations
SELECT * EXCLUDE (copy_id, weight), sum(weight)::BIGINT AS row_change
FROM (
    SELECT *, 1 AS weight FROM pairs JOIN report ON copy_id = doc_id
    UNION ALL
    SELECT *, -1 FROM pairs JOIN report ON copy_id = previous_doc_id
)
GROUP BY ALL
HAVING row_change <> 0
