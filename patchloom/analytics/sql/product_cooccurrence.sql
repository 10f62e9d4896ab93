-- All pairs of a feed's products, counted directly.
WITH
sizes AS (SELECT feed_id, product_id, count(*) AS n FROM product_cves GROUP BY ALL),
totals AS (SELECT feed_id, count(DISTINCT cve) AS total FROM product_cves GROUP BY ALL),
pairs AS (
    SELECT feed_id, a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_cves
    FROM product_cves a JOIN product_cves b USING (feed_id, cve)
    WHERE a.product_id <> b.product_id
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT p.*, shared_cves / a.n AS confidence, confidence / (b.n / total) AS lift
FROM pairs p
JOIN totals USING (feed_id)
JOIN sizes a ON a.feed_id = p.feed_id AND a.product_id = product_a
JOIN sizes b ON b.feed_id = p.feed_id AND b.product_id = product_b
