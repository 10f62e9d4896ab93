-- Scores for one named product of the family.
WITH
documents AS (SELECT *, doc_id AS copy_id, 'Windows' AS family FROM archive),
rules AS (SELECT true AS by_cve, true AS dedupe),
$report_relations
SELECT copy_id AS doc_id, * EXCLUDE (copy_id)
FROM with_scores JOIN flat_products USING (copy_id, CVSSScoreSets_ProductID)
WHERE ProductTree_Value IS NOT NULL
