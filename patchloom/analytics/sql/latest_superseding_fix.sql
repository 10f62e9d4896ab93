-- A breadth-first search down from every final fix.
WITH RECURSIVE below (feed_id, final_id, fix_id, hops) USING KEY (feed_id, final_id, fix_id) AS (
    SELECT feed_id, fix_id, fix_id, 0 FROM (FROM fix_ids EXCEPT SELECT feed_id, older FROM supersedes)
    UNION ALL
    SELECT DISTINCT b.feed_id, b.final_id, s.older, b.hops + 1
    FROM below b
    JOIN supersedes s ON s.feed_id = b.feed_id AND s.newer = b.fix_id
    ANTI JOIN recurring.below seen ON seen.feed_id = b.feed_id AND seen.final_id = b.final_id AND seen.fix_id = s.older
)
SELECT feed_id, fix_id, count(final_id) AS final_fixes, max(final_id) AS latest_fix_id, arg_max(hops, final_id) AS hops
FROM fix_ids LEFT JOIN below USING (feed_id, fix_id)
GROUP BY ALL
