-- After all loads, the stored report is that of the current copies.
WITH
documents AS (SELECT *, doc_id AS copy_id, 'Windows' AS family FROM archive WHERE is_current),
rules AS (SELECT true AS by_cve, true AS dedupe),
$report_relations
SELECT feed_id, doc_key, copy_id AS doc_id, report.* EXCLUDE (copy_id, doc_key)
FROM report JOIN (SELECT copy_id, feed_id FROM documents) USING (copy_id)
