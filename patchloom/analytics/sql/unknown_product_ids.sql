-- Listed but unnamed products, each against all of its feed's earlier names for it.
WITH unnamed AS (
    SELECT doc_id, feed_id, fetched_at, product_id, count(*) AS mentions
    FROM (
        SELECT * EXCLUDE (r) FROM status_listings
        UNION ALL SELECT * EXCLUDE (r) FROM score_listings
        UNION ALL SELECT * EXCLUDE (r) FROM threat_listings
        UNION ALL SELECT * EXCLUDE (r) FROM remediation_listings
    )
    ANTI JOIN (FROM leaves WHERE product_name IS NOT NULL) USING (doc_id, product_id)
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    u.doc_id, u.product_id, EXISTS (FROM leaves t WHERE t.doc_id = u.doc_id AND t.product_id = u.product_id) AS in_tree,
    mentions, l.doc_id AS source_doc_id, l.product_name AS recovered_name
FROM unnamed u
LEFT JOIN (FROM leaves WHERE product_name IS NOT NULL) l
    ON l.feed_id = u.feed_id AND l.product_id = u.product_id AND l.fetched_at < u.fetched_at
QUALIFY row_number() OVER (
    PARTITION BY u.doc_id, u.product_id ORDER BY l.fetched_at DESC, l.doc_id DESC, l.product_name
) = 1
