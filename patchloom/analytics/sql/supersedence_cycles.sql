-- Fixes that reach one another.
SELECT feed_id, newer AS fix_id, min(older) AS circle_id, count(*) AS circle_size
FROM (FROM lineage INTERSECT SELECT feed_id, older, newer FROM lineage)
GROUP BY ALL
HAVING count(*) > 1
