-- Whole entries of successive copies, compared directly.
WITH
pairs AS (
    SELECT doc_id, lag(doc_id) OVER (PARTITION BY feed_id, doc_key ORDER BY fetched_at, doc_id) AS previous_doc_id
    FROM bulletins
    QUALIFY previous_doc_id IS NOT NULL
),
last_entries AS (
    SELECT doc_id AS copy_id, cve, e, list_max([s.BaseScore FOR s IN e.CVSSScoreSets]) AS score
    FROM entries WHERE cve IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_id, cve ORDER BY entry_index DESC) = 1
)
SELECT
    doc_id, cve, previous_doc_id,
    CASE WHEN o.copy_id IS NULL THEN 'added' WHEN n.copy_id IS NULL THEN 'removed' ELSE 'changed' END AS difference,
    o.score AS old_score, n.score AS new_score
FROM (FROM pairs JOIN last_entries ON copy_id = doc_id) n
FULL JOIN (FROM pairs JOIN last_entries ON copy_id = previous_doc_id) o USING (doc_id, previous_doc_id, cve)
WHERE n.e IS DISTINCT FROM o.e
