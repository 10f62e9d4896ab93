-- Every leaf, and one row for each family without leaves.
SELECT doc_id, doc_key, family, product_id, product_name FROM leaves
UNION ALL
SELECT doc_id, doc_key, f.Name, NULL, NULL FROM family_records WHERE coalesce(len(f.Items), 0) = 0
