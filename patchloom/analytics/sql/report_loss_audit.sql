-- The first rule that keeps each score set out of the report.
SELECT doc_key, outcome, count(*) AS score_sets
FROM (
    SELECT doc_key, CASE
        WHEN cve IS NULL THEN 'no_cve'
        WHEN id IS NULL THEN 'no_product'
        WHEN list_count(r.ProductID) > 1 THEN 'several_products'
        WHEN NOT EXISTS (FROM leaves l WHERE l.doc_id = s.doc_id AND family = 'Windows' AND product_id = id)
            THEN 'outside_family'
        WHEN NOT EXISTS (
            FROM leaves l WHERE l.doc_id = s.doc_id AND family = 'Windows' AND product_id = id AND product_name NOT NULL
        ) THEN 'unnamed_product'
        WHEN EXISTS (
            FROM threat_records t
            WHERE t.doc_id = s.doc_id AND t.cve = s.cve AND list_count(t.r.ProductID) = 1
                AND list_max(t.r.ProductID) = id
        ) THEN if(
            EXISTS (FROM remediation_listings m WHERE m.doc_id = s.doc_id AND m.cve = s.cve AND product_id = id),
            'reported', 'no_remediation'
        )
        WHEN EXISTS (FROM remediation_listings m WHERE m.doc_id = s.doc_id AND m.cve = s.cve AND product_id IS NULL)
            THEN 'reported_without_threat'
        ELSE 'no_threat'
    END AS outcome
    FROM (SELECT *, list_max(r.ProductID) AS id FROM score_records) s
)
GROUP BY ALL
