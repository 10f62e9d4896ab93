-- The wide table with repeated remediations left in.
WITH
documents AS (SELECT *, doc_id AS copy_id, 'Windows' AS family FROM archive),
rules AS (SELECT true AS by_cve, false AS dedupe),
$report_relations
SELECT * RENAME (copy_id AS doc_id) FROM wide
