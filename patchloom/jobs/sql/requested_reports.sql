-- Each request with the bulletin known at its time and the size of its report.
WITH
resolved AS (
    SELECT request_id, q.doc_key, doc_id, coalesce(family, 'Windows') AS family
    FROM requests q
    LEFT JOIN bulletins b ON b.feed_id = q.feed_id AND b.doc_key = q.doc_key AND fetched_at <= as_of
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, doc_id DESC) = 1
),
documents AS (
    SELECT request_id AS copy_id, family, archive.* FROM resolved JOIN archive USING (doc_id)
),
rules AS (SELECT true AS by_cve, true AS dedupe),
$report_relations
SELECT request_id, doc_key, doc_id, if(doc_id IS NULL, NULL, coalesce(n, 0)) AS report_rows
FROM resolved LEFT JOIN (SELECT copy_id, count(*) AS n FROM report GROUP BY ALL) ON copy_id = request_id
