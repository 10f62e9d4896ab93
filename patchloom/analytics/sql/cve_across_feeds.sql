-- CVEs that at least two feeds list.
WITH
listed AS (
    SELECT
        upper(trim(cve, ' ')) AS name, feed_id, fetched_at, list_max([s.BaseScore FOR s IN e.CVSSScoreSets]) AS score,
        rank() OVER (PARTITION BY name, feed_id ORDER BY fetched_at DESC, doc_id DESC) = 1 AS is_latest
    FROM entries
),
per_feed AS (
    SELECT name, feed_id, min(fetched_at) AS seen, max(score) FILTER (is_latest) AS score FROM listed GROUP BY ALL
)
SELECT
    name AS cve, count(*) AS feeds, min(seen) AS first_seen, first(feed_id ORDER BY seen, feed_id) AS first_feed_id,
    min(score) AS min_score, max(score) AS max_score
FROM per_feed
WHERE name <> ''
GROUP BY name
HAVING feeds > 1
