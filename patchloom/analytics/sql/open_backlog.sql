-- CVEs opened and closed per day, and the running balance.
SELECT *, sum(opened - closed) OVER (PARTITION BY feed_id ORDER BY event_date)::BIGINT AS still_open
FROM (
    SELECT feed_id, event_date, count(*) FILTER (opens) AS opened, count(*) FILTER (NOT opens) AS closed
    FROM (
        SELECT feed_id, disclosed_on AS event_date, true AS opens FROM lifecycles
        UNION ALL
        SELECT feed_id, greatest(disclosed_on, fixed_on), false FROM lifecycles WHERE fixed_on IS NOT NULL
    )
    GROUP BY ALL
)
