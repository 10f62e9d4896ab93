-- All pairs of feeds that close a CVE under the same fix id, counted directly.
WITH findings AS (
    SELECT *, count(*) OVER (PARTITION BY feed_id) AS n
    FROM (SELECT DISTINCT feed_id, cve, fix_id FROM fixes WHERE cve IS NOT NULL AND fix_id IS NOT NULL)
)
SELECT
    a.feed_id AS feed_a, b.feed_id AS feed_b, count(*) AS shared_findings,
    count(*) / a.n AS share_of_a, count(*) / b.n AS share_of_b
FROM findings a JOIN findings b USING (cve, fix_id)
WHERE a.feed_id < b.feed_id
GROUP BY 1, 2, a.n, b.n
HAVING 10 * count(*) >= 3 * (a.n + b.n - count(*))
