-- The newer of each month's current bulletin and newest usable download; the bulletin wins a tie.
SELECT
    feed_id, doc_key,
    CASE WHEN a.doc_id IS NULL THEN 'inserted' WHEN d.fetched_at > a.fetched_at THEN 'updated' ELSE 'kept' END
        AS outcome,
    if(outcome = 'kept', a.doc_id, NULL) AS doc_id,
    if(outcome = 'kept', NULL, d.fetch_id) AS fetch_id,
    if(outcome = 'kept', a.fetched_at, d.fetched_at) AS fetched_at,
    coalesce(if(outcome = 'kept', len(a.vulnerability), len(d.vulnerability)), 0) AS entries
FROM (FROM archive WHERE is_current) a
FULL JOIN (FROM downloads WHERE is_current) d USING (feed_id, doc_key)
