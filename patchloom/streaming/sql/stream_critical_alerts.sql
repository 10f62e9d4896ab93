-- The earliest critical update of each feed's CVE and product.
SELECT
    feed_id, cve, product_id, update_id, published_at,
    max(s.BaseScore) AS base_score, min(product_name) AS product_name
FROM (SELECT *, unnest(s.ProductID) AS product_id FROM (SELECT *, unnest(entry.CVSSScoreSets) AS s FROM updates))
JOIN leaves USING (feed_id, doc_key, product_id)
WHERE cve IS NOT NULL AND change_type <> 'withdraw' AND s.BaseScore >= 9
    AND is_current AND family = 'Windows' AND leaves.product_name IS NOT NULL
GROUP BY feed_id, cve, product_id, update_id, published_at
QUALIFY row_number() OVER (PARTITION BY feed_id, cve, product_id ORDER BY published_at, update_id) = 1
