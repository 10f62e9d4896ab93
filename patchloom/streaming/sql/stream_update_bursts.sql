-- Each CVE's updates, cut wherever more than six hours pass.
WITH numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY cve ORDER BY published_at, update_id) AS burst
    FROM (
        SELECT *, published_at > lag(published_at) OVER by_time + INTERVAL 6 HOUR AS breaks
        FROM updates
        WHERE cve IS NOT NULL
        WINDOW by_time AS (PARTITION BY cve ORDER BY published_at, update_id)
    )
)
SELECT
    cve, min(published_at) AS started_at, max(published_at) AS ended_at,
    count(*) AS updates, count(DISTINCT feed_id) AS feeds
FROM numbered
GROUP BY cve, burst
