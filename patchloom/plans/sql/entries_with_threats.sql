-- The wide table before remediations.
WITH
documents AS (SELECT *, doc_id AS copy_id, 'Windows' AS family FROM archive),
rules AS (SELECT true AS by_cve, true AS dedupe),
$report_relations
SELECT * EXCLUDE (scope) RENAME (copy_id AS doc_id) FROM with_threats
