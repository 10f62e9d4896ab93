-- The current entries after each one's latest update, if that is newer.
WITH
target AS (
    FROM entries WHERE is_current AND cve IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_id, cve ORDER BY entry_index DESC) = 1
),
latest AS (
    FROM updates WHERE cve IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed_id, doc_key, cve ORDER BY published_at DESC, update_id DESC) = 1
),
merged AS (
    SELECT *, coalesce(fetched_at IS NULL OR published_at > fetched_at, false) AS applies
    FROM target FULL JOIN latest USING (feed_id, doc_key, cve)
)
SELECT
    feed_id, doc_key, cve, if(applies, published_at, fetched_at) AS version_at,
    if(applies, update_id, NULL) AS update_id, if(applies, entry.Title.Value, e.Title.Value) AS title,
    if(applies, score, list_max([s.BaseScore FOR s IN e.CVSSScoreSets])) AS max_base_score
FROM merged
WHERE NOT (applies AND change_type = 'withdraw')
