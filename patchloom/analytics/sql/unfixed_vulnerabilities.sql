-- Affected pairs that no fix of the feed lists.
SELECT *, EXISTS (
    FROM remediation_listings w
    WHERE w.is_current AND w.r.Type IN (0, 1) AND w.feed_id = a.feed_id AND w.cve = a.cve
        AND (w.product_id = a.product_id OR list_max(w.r.ProductID) IS NULL)
) AS has_workaround
FROM (
    SELECT feed_id, cve, product_id, max(base_score) AS base_score, count(DISTINCT doc_key) AS months
    FROM affected ANTI JOIN fixes USING (feed_id, cve, product_id)
    WHERE is_current
    GROUP BY ALL
) a
