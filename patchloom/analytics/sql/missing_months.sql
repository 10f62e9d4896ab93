-- The months that each feed's archive skips.
WITH calendar AS (
    SELECT feed_id, strftime(day, '%Y-%b') AS doc_key
    FROM (
        SELECT feed_id, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS day
        FROM bulletins JOIN months USING (doc_key)
        GROUP BY feed_id
    )
)
SELECT
    feed_id, doc_key, count(DISTINCT fetch_id) AS attempts, max(fetched_at) AS last_attempt_at,
    first(http_status ORDER BY fetched_at DESC, fetch_id DESC) AS last_status
FROM (FROM calendar EXCEPT SELECT feed_id, doc_key FROM bulletins)
LEFT JOIN bulletin_responses USING (feed_id, doc_key)
GROUP BY ALL
