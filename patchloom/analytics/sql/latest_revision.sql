-- The highest of each CVE's distinct revisions.
SELECT doc_id, cve, count(*) OVER (PARTITION BY doc_id, cve) AS revisions, revision_number, revision_date, description
FROM (
    SELECT DISTINCT
        doc_id, cve, r.Number AS revision_number, r.Date AS revision_date, r.Description.Value AS description
    FROM revision_records
    WHERE is_current AND cve IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY doc_id, cve
    ORDER BY
        CASE WHEN regexp_full_match(revision_number, '[0-9]{1,9}(\.[0-9]{1,9})?')
            THEN list_resize(split(revision_number, '.')::INT[], 2, 0) END DESC NULLS LAST,
        revision_date DESC NULLS LAST, revision_number DESC NULLS LAST, description DESC NULLS LAST
) = 1
