-- Runs of one name, found by the difference of two row numbers.
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY feed_id, product_id ORDER BY month_start)
        - row_number() OVER (PARTITION BY feed_id, product_id, product_name ORDER BY month_start) AS run
    FROM (
        SELECT feed_id, product_id, month_start, min(product_name) AS product_name
        FROM leaves JOIN months USING (doc_key)
        WHERE is_current AND product_id IS NOT NULL AND leaves.product_name IS NOT NULL
        GROUP BY ALL
    )
)
SELECT
    feed_id, product_id, min(month_start) AS valid_from,
    lead(min(month_start)) OVER (PARTITION BY feed_id, product_id ORDER BY min(month_start)) AS valid_to,
    product_name, count(*) AS months
FROM numbered
GROUP BY feed_id, product_id, product_name, run
