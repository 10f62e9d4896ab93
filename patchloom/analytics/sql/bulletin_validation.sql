-- Each bulletin's defects, counted.
WITH
types AS (
    SELECT doc_id, 'Notes' AS list_name, r.Type AS code FROM note_records
    UNION ALL SELECT doc_id, 'ProductStatuses', r.Type FROM status_records
    UNION ALL SELECT doc_id, 'Threats', r.Type FROM threat_records
    UNION ALL SELECT doc_id, 'Remediations', r.Type FROM remediation_records
),
defects AS (
    SELECT doc_id, 'null cve' AS kind FROM entries WHERE cve IS NULL
    UNION ALL SELECT doc_id, 'repeated cve' FROM entries GROUP BY doc_id, cve HAVING count(cve) > 1
    UNION ALL SELECT doc_id, 'bad score' FROM score_records WHERE (r.BaseScore BETWEEN 0 AND 10) IS NOT TRUE
    UNION ALL SELECT doc_id, 'no product' FROM score_records WHERE list_max(r.ProductID) IS NULL
    UNION ALL SELECT doc_id, 'unknown type' FROM types ANTI JOIN type_codes USING (list_name, code)
    UNION ALL SELECT doc_id, 'broken leaf' FROM leaves WHERE product_id IS NULL OR product_name IS NULL
    UNION ALL SELECT doc_id, 'repeated product' FROM leaves GROUP BY doc_id, product_id HAVING count(product_id) > 1
)
SELECT
    doc_id,
    count(*) FILTER (kind = 'null cve') AS null_cves,
    count(*) FILTER (kind = 'repeated cve') AS repeated_cves,
    count(*) FILTER (kind = 'bad score') AS bad_scores,
    count(*) FILTER (kind = 'no product') AS productless_scores,
    count(*) FILTER (kind = 'unknown type') AS unknown_types,
    count(*) FILTER (kind = 'broken leaf') AS broken_leaves,
    count(*) FILTER (kind = 'repeated product') AS repeated_products,
    count(kind) = 0 AND doc_id IN (SELECT doc_id FROM entries INTERSECT SELECT doc_id FROM leaves) AS is_valid
FROM bulletins LEFT JOIN defects USING (doc_id)
GROUP BY doc_id
