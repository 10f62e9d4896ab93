-- Each pair of successive copies, for every CVE that its month ever had, with the updates in between.
WITH
followed AS (SELECT feed_id, doc_key, cve FROM listed_states UNION SELECT feed_id, doc_key, cve FROM announced_states),
pairs AS (
    SELECT doc_id, feed_id, doc_key, fetched_at, lag(doc_id) OVER month AS old_id, lag(fetched_at) OVER month AS old_at
    FROM bulletins
    WINDOW month AS (PARTITION BY feed_id, doc_key ORDER BY fetched_at, doc_id)
    QUALIFY old_id IS NOT NULL
),
latest AS (
    SELECT doc_id, cve, update_id, state FROM pairs JOIN announced_states USING (feed_id, doc_key)
    WHERE published_at > old_at AND published_at <= fetched_at
    QUALIFY row_number() OVER (PARTITION BY doc_id, cve ORDER BY published_at DESC, update_id DESC) = 1
)
SELECT
    p.doc_id, f.cve, p.feed_id, p.doc_key, u.update_id,
    CASE
        WHEN u.update_id IS NULL THEN 'unannounced'
        WHEN n.state IS NOT DISTINCT FROM u.state THEN 'confirmed'
        WHEN n.state IS NOT DISTINCT FROM o.state THEN 'not_applied'
        ELSE 'conflicting'
    END AS verdict
FROM pairs p JOIN followed f USING (feed_id, doc_key)
LEFT JOIN listed_states n ON n.doc_id = p.doc_id AND n.cve = f.cve
LEFT JOIN listed_states o ON o.doc_id = p.old_id AND o.cve = f.cve
LEFT JOIN latest u ON u.doc_id = p.doc_id AND u.cve = f.cve
WHERE u.update_id IS NOT NULL OR n.state IS DISTINCT FROM o.state
