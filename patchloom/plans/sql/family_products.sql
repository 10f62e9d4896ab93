-- The leaves of one family, and one row where it has none.
SELECT doc_id, doc_key, product_id AS ProductTree_ProductID, product_name AS ProductTree_Value
FROM leaves WHERE family = 'Windows'
UNION ALL
SELECT doc_id, doc_key, NULL, NULL FROM family_records WHERE f.Name = 'Windows' AND coalesce(len(f.Items), 0) = 0
