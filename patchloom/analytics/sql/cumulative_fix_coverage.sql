-- Each fix with everything that it replaces.
SELECT
    l.feed_id, newer AS fix_id, count(DISTINCT cve) FILTER (older = newer) AS direct_cves,
    count(DISTINCT older) FILTER (older <> newer) AS replaced_fixes, count(DISTINCT cve) AS total_cves
FROM lineage l LEFT JOIN fixes f ON f.feed_id = l.feed_id AND f.fix_id = older
GROUP BY l.feed_id, newer
