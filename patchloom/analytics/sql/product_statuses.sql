-- The labels of the statuses that list each product.
SELECT
    doc_id, cve, product_id, string_agg(DISTINCT word, '; ' ORDER BY word) AS status_labels,
    count(DISTINCT r.Type) FILTER (r.Type IN (3, 4)) = 2 AS contradictory
FROM (
    SELECT *, coalesce(label, 'unknown') AS word
    FROM status_listings LEFT JOIN (FROM type_codes WHERE list_name = 'ProductStatuses') ON code = r.Type
)
WHERE is_current AND cve IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL
