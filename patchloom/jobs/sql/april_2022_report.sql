-- The report of each feed's newest usable download of April 2022.
WITH
documents AS (
    SELECT *, fetch_id AS copy_id, 'Windows' AS family FROM downloads WHERE is_current AND doc_key = '2022-Apr'
),
rules AS (SELECT true AS by_cve, true AS dedupe),
$report_relations
SELECT feed_id, report.* EXCLUDE (copy_id)
FROM report JOIN (SELECT copy_id, feed_id FROM documents) USING (copy_id)
