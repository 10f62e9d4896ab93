-- Whole entries and trees of the archive, compared directly instead of by digest.
WITH
firsts AS (
    SELECT doc_id FROM entries WHERE e IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed_id, e ORDER BY fetched_at, doc_id) = 1
)
SELECT
    doc_id, feed_id, doc_key, len(vulnerability) AS entries,
    if(vulnerability IS NULL, NULL, coalesce(array_to_string([e.CVE FOR e IN vulnerability], '; '), '')) AS cves,
    (SELECT count(*) FROM firsts WHERE firsts.doc_id = b.doc_id) AS new_entries,
    if(producttree IS NULL, NULL, first_value(doc_id) OVER same_tree) AS tree_doc_id
FROM bulletins b
WINDOW same_tree AS (PARTITION BY feed_id, producttree ORDER BY fetched_at, doc_id)
