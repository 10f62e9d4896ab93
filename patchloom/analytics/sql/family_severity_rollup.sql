-- CVEs by severity at three grains.
WITH
pairs AS (
    SELECT family, a.doc_key, cve, base_score FROM affected a JOIN leaves USING (doc_id, product_id)
    WHERE a.is_current AND family IS NOT NULL
),
graded AS (
    SELECT 'month' AS grain, family, doc_key, max(base_score) AS score FROM pairs GROUP BY family, doc_key, cve
    UNION ALL SELECT 'family', family, 'ALL', max(base_score) FROM pairs GROUP BY family, cve
    UNION ALL SELECT 'total', 'ALL', 'ALL', max(base_score) FROM pairs GROUP BY cve
)
SELECT
    grain, family, doc_key, count(*) AS cves, count(*) FILTER (score >= 9) AS critical,
    count(*) FILTER (score >= 7 AND score < 9) AS high, count(*) FILTER (score >= 4 AND score < 7) AS medium,
    count(*) FILTER (score < 4) AS low, count(*) FILTER (score IS NULL) AS unscored
FROM graded
GROUP BY ALL
