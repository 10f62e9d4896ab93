-- The latest update of each feed's CVE.
SELECT
    feed_id, cve, update_id, published_at, doc_key, change_type = 'withdraw' AS withdrawn, entry.Title.Value AS title,
    score AS max_base_score, count(*) OVER (PARTITION BY feed_id, cve) AS updates
FROM updates
WHERE cve IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed_id, cve ORDER BY published_at DESC, update_id DESC) = 1
