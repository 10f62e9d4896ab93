-- The flags in each CVE's general threats.
WITH general AS (
    SELECT doc_id, cve, count(*) AS n, flatten(list(split(replace(lower(r.Description.Value), ' ', ''), ';'))) AS pieces
    FROM threat_records
    WHERE r.Type = 1 AND list_max(r.ProductID) IS NULL
    GROUP BY ALL
)
SELECT
    feed_id, doc_key, cve, coalesce(n, 0) AS general_threats,
    CASE WHEN 'disclosed:yes' IN pieces THEN true WHEN 'disclosed:no' IN pieces THEN false END AS disclosed,
    CASE WHEN 'exploited:yes' IN pieces THEN true WHEN 'exploited:no' IN pieces THEN false END AS exploited
FROM (SELECT DISTINCT doc_id, feed_id, doc_key, cve FROM entries WHERE is_current AND cve IS NOT NULL)
LEFT JOIN general USING (doc_id, cve)
