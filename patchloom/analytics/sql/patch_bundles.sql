-- The smallest CVE is handed from neighbour to neighbour until nothing changes.
WITH RECURSIVE
named AS (SELECT DISTINCT feed_id, fix_id, cve FROM fixes WHERE fix_id IS NOT NULL AND cve IS NOT NULL),
links AS (SELECT DISTINCT a.cve, b.cve AS neighbour FROM named a JOIN named b USING (feed_id, fix_id)),
labelled (cve, bundle_id) USING KEY (cve) AS (
    SELECT DISTINCT cve, cve FROM entries WHERE is_current AND cve IS NOT NULL
    UNION ALL
    SELECT neighbour, min(changed.bundle_id)
    FROM labelled changed
    JOIN links ON links.cve = changed.cve
    JOIN recurring.labelled known ON known.cve = neighbour
    WHERE changed.bundle_id < known.bundle_id
    GROUP BY neighbour
),
totals AS (
    SELECT
        bundle_id, count(DISTINCT cve) AS bundle_cves,
        count(DISTINCT (feed_id, fix_id)) FILTER (fix_id IS NOT NULL) AS bundle_fixes
    FROM labelled LEFT JOIN named USING (cve)
    GROUP BY ALL
)
SELECT cve, bundle_id, bundle_cves, bundle_fixes FROM labelled JOIN totals USING (bundle_id)
