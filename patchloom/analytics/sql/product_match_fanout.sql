-- Triples by product alone are multiplied out; those that share a CVE are really joined.
WITH
s AS (SELECT doc_id, cve, list_aggregate(r.ProductID, 'string_agg', '; ') AS product_key FROM score_records),
t AS (SELECT doc_id, cve, list_aggregate(r.ProductID, 'string_agg', '; ') AS product_key FROM threat_records),
m AS (SELECT doc_id, cve, product_id AS product_key FROM remediation_listings),
same_cve AS (
    SELECT doc_id, product_key, count(*) AS n
    FROM s JOIN t USING (doc_id, cve, product_key) JOIN m USING (doc_id, cve, product_key)
    GROUP BY ALL
)
SELECT
    doc_id, product_key, score_sets, threats, remediations, score_sets * threats * remediations AS product_matches,
    coalesce(n, 0) AS cve_matches, (product_matches - cve_matches) / product_matches AS mixed_share
FROM (SELECT doc_id, product_key, count(*) AS score_sets FROM s GROUP BY ALL)
JOIN (SELECT doc_id, product_key, count(*) AS threats FROM t GROUP BY ALL) USING (doc_id, product_key)
JOIN (SELECT doc_id, product_key, count(*) AS remediations FROM m GROUP BY ALL) USING (doc_id, product_key)
LEFT JOIN same_cve USING (doc_id, product_key)
WHERE product_key <> ''
