-- Each bulletin's fixes, ranked.
SELECT *, row_number() OVER (
    PARTITION BY feed_id, doc_key ORDER BY max_base_score DESC NULLS LAST, cves DESC, fix_id
)::INT AS place
FROM (
    SELECT
        f.feed_id, f.doc_key, fix_id, count(DISTINCT cve) AS cves, count(DISTINCT product_id) AS products,
        max(s.r.BaseScore) AS max_base_score, count(*) FILTER (f.r.RestartRequired.Value = 'Yes') > 0 AS restart
    FROM fixes f LEFT JOIN score_listings s USING (doc_id, cve, product_id)
    WHERE fix_id IS NOT NULL AND cve IS NOT NULL
    GROUP BY ALL
)
