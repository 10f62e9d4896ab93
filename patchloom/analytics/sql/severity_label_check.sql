-- Each stated severity beside the band of the same product's top score.
SELECT
    feed_id, stated_severity,
    CASE
        WHEN score >= 9 THEN 'critical' WHEN score >= 7 THEN 'high' WHEN score >= 4 THEN 'medium'
        WHEN score < 4 THEN 'low' ELSE 'unscored'
    END AS scored_severity,
    count(*) AS findings
FROM (
    SELECT DISTINCT feed_id, doc_id, cve, product_id, lower(trim(r.Description.Value, ' ')) AS stated_severity
    FROM threat_listings
    WHERE is_current AND r.Type = 3 AND cve IS NOT NULL AND product_id IS NOT NULL AND stated_severity IS NOT NULL
)
LEFT JOIN (SELECT doc_id, cve, product_id, max(r.BaseScore) AS score FROM score_listings GROUP BY ALL)
    USING (doc_id, cve, product_id)
GROUP BY ALL
