-- Each affected pair with what its bulletin says about it.
SELECT feed_id, doc_key, cve, product_id, family, product_name, base_score, impacts, fixes
FROM (
    SELECT doc_id, feed_id, doc_key, cve, product_id, max(base_score) AS base_score
    FROM affected WHERE is_current
    GROUP BY ALL
)
LEFT JOIN (SELECT doc_id, product_id, min(family) AS family, min(product_name) AS product_name FROM leaves GROUP BY ALL)
    USING (doc_id, product_id)
LEFT JOIN (
    SELECT doc_id, cve, product_id, string_agg(DISTINCT text, '; ' ORDER BY text) AS impacts
    FROM (SELECT *, r.Description.Value AS text FROM threat_listings WHERE r.Type = 0)
    GROUP BY ALL
) USING (doc_id, cve, product_id)
LEFT JOIN (
    SELECT doc_id, cve, product_id, string_agg(DISTINCT fix_id, '; ' ORDER BY fix_id) AS fixes FROM fixes GROUP BY ALL
) USING (doc_id, cve, product_id)
