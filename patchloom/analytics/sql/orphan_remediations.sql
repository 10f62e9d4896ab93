-- Remedied pairs that no score set, or no threat, lists on its own.
WITH
scored AS (
    SELECT DISTINCT doc_id, cve, product_id, true AS has_score FROM score_listings WHERE list_count(r.ProductID) = 1
),
threatened AS (
    SELECT DISTINCT doc_id, cve, product_id, true AS has_threat FROM threat_listings WHERE list_count(r.ProductID) = 1
)
SELECT
    doc_id, cve, product_id, if(has_score, 'no_threat', 'no_score') AS reason,
    string_agg(DISTINCT r.Description.Value, '; ' ORDER BY r.Description.Value) AS descriptions
FROM remediation_listings
LEFT JOIN scored USING (doc_id, cve, product_id)
LEFT JOIN threatened USING (doc_id, cve, product_id)
WHERE is_current AND cve IS NOT NULL AND product_id IS NOT NULL AND (has_score AND has_threat) IS NULL
GROUP BY ALL
