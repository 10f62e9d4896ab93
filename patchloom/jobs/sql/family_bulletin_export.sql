-- The entries that list a product of the family, with the records that they keep.
WITH
wanted AS (
    SELECT doc_id, list(product_id) AS ids FROM leaves
    WHERE is_current AND family = 'Windows' AND product_id IS NOT NULL
    GROUP BY ALL
),
records AS (
    SELECT doc_id, entry_index, cve, 'status' AS kind, r.ProductID AS listed FROM status_records
    UNION ALL SELECT doc_id, entry_index, cve, 'score', r.ProductID FROM score_records
    UNION ALL SELECT doc_id, entry_index, cve, 'threat', r.ProductID FROM threat_records
    UNION ALL SELECT doc_id, entry_index, cve, 'remediation', r.ProductID FROM remediation_records
),
kept AS (
    SELECT
        doc_id, entry_index AS old_index, cve,
        count(*) FILTER (kind = 'status') AS statuses, count(*) FILTER (kind = 'score') AS score_sets,
        count(*) FILTER (kind = 'threat') AS threats, count(*) FILTER (kind = 'remediation') AS remediations,
        list_sort(list_distinct(flatten(list(list_intersect(listed, ids))))) AS remaining
    FROM records JOIN wanted USING (doc_id)
    WHERE coalesce(len(listed), 0) = 0 OR list_has_any(listed, ids)
    GROUP BY ALL
)
SELECT
    doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY old_index) - 1)::INT AS entry_index, cve,
    statuses, score_sets, threats, remediations, array_to_string(remaining, '; ') AS product_ids
FROM kept
WHERE len(remaining) > 0
