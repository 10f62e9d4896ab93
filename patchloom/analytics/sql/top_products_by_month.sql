-- Each month's ten most critically affected products.
SELECT
    doc_key,
    row_number() OVER (PARTITION BY doc_key ORDER BY critical_cves DESC, cves DESC, feed_id, product_id)::INT AS place,
    feed_id, product_id, product_name, critical_cves, cves
FROM (
    SELECT
        doc_id, feed_id, doc_key, product_id,
        count(DISTINCT cve) FILTER (base_score >= 9) AS critical_cves, count(DISTINCT cve) AS cves
    FROM affected WHERE is_current
    GROUP BY ALL
)
LEFT JOIN (SELECT doc_id, product_id, min(product_name) AS product_name FROM leaves GROUP BY ALL)
    USING (doc_id, product_id)
QUALIFY place <= 10
