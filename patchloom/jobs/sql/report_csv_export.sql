-- The current report as a CSV file holds it: empty text is null.
WITH
documents AS (SELECT *, doc_id AS copy_id, 'Windows' AS family FROM archive WHERE is_current),
rules AS (SELECT true AS by_cve, true AS dedupe),
$report_relations
SELECT CASE WHEN COLUMNS(*)::TEXT <> '' THEN COLUMNS(*) END
FROM (
    SELECT feed_id, report.* EXCLUDE (copy_id)
    FROM report JOIN (SELECT copy_id, feed_id FROM documents) USING (copy_id)
)
