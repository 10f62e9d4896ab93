-- Days from disclosure to fix, read off each feed's sorted delays.
SELECT
    feed_id, disclosed_cves, fixed_cves, list_avg(delays) AS mean_days,
    delays[(fixed_cves + 1) // 2] AS median_days, delays[(9 * fixed_cves + 9) // 10] AS p90_days
FROM (
    SELECT
        feed_id, count(*) AS disclosed_cves, count(fixed_on) AS fixed_cves,
        list_sort(list(greatest(fixed_on - disclosed_on, 0)::INT) FILTER (fixed_on IS NOT NULL)) AS delays
    FROM lifecycles
    GROUP BY ALL
)
