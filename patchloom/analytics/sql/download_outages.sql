-- Runs of failures, numbered by the answers before them.
WITH numbered AS (
    SELECT *, count(*) FILTER (NOT failed) OVER by_time AS run, lead(fetched_at) OVER by_time AS next_at
    FROM (
        SELECT DISTINCT fetch_id, feed_id, fetched_at, coalesce(http_status >= 400, true) AS failed
        FROM bulletin_responses
    )
    WINDOW by_time AS (PARTITION BY feed_id ORDER BY fetched_at, fetch_id)
)
SELECT
    first(fetch_id ORDER BY fetched_at, fetch_id) AS first_fetch_id, feed_id, min(fetched_at) AS started_at,
    max(fetched_at) AS last_failed_at, count(*) AS failures, last(next_at ORDER BY fetched_at, fetch_id) AS recovered_at
FROM numbered
WHERE failed
GROUP BY feed_id, run
