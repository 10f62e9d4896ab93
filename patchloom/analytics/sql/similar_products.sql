-- All pairs of products that share a CVE, counted directly.
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY feed_id, product_id) AS n FROM product_cves QUALIFY n >= 5)
SELECT
    a.feed_id AS feed_a, a.product_id AS product_a, b.feed_id AS feed_b, b.product_id AS product_b,
    count(*) AS shared_cves, count(*) / (a.n + b.n - count(*)) AS similarity
FROM sized a JOIN sized b USING (cve)
WHERE (a.feed_id, a.product_id) < (b.feed_id, b.product_id)
GROUP BY 1, 2, 3, 4, a.n, b.n
HAVING 10 * count(*) >= 7 * (a.n + b.n - count(*))
