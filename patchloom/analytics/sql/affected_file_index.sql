-- What touches each file.
SELECT
    feed_id, lower(trim(file.FileName, ' ')) AS file_name,
    count(DISTINCT cve) AS cves, count(DISTINCT fix_id) AS fixes, count(DISTINCT product_id) AS products
FROM (SELECT *, unnest(r.AffectedFiles) AS file FROM fixes)
WHERE file_name <> ''
GROUP BY ALL
