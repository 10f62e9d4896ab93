-- Every path and type in the usable bodies, found by descending one level at a time.
WITH RECURSIVE visited AS (
    SELECT fetch_id, feed_id, fetched_at, NULL::TEXT AS json_path, document::JSON AS value FROM downloads
    UNION ALL
    SELECT fetch_id, feed_id, fetched_at, child.path, child.value
    FROM (
        SELECT fetch_id, feed_id, fetched_at, unnest(CASE json_type(value)
            WHEN 'OBJECT' THEN
                [{path: concat_ws('.', json_path, m.key), value: m.value} FOR m IN map_entries(value::MAP(TEXT, JSON))]
            WHEN 'ARRAY' THEN [{path: json_path || '[]', value: item} FOR item IN value::JSON[]]
        END) AS child
        FROM visited
    )
)
SELECT
    json_path,
    CASE
        WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN json_type(value) = 'VARCHAR' THEN 'string'
        ELSE coalesce(lower(json_type(value)), 'null')
    END AS json_type,
    count(DISTINCT fetch_id) AS responses, count(DISTINCT feed_id) AS feeds,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM visited
WHERE json_path IS NOT NULL
GROUP BY ALL
