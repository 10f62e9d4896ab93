-- The rows that each month puts in each flat table.
WITH stored AS (
    SELECT doc_key, 'vulnerabilities' AS table_name, 1 AS n FROM entries
    UNION ALL SELECT doc_key, 'revisions', 1 FROM revision_records
    UNION ALL SELECT doc_key, 'scores', 1 FROM score_records
    UNION ALL SELECT doc_key, 'notes', 1 FROM note_records
    UNION ALL SELECT doc_key, 'statuses', 1 FROM status_records
    UNION ALL SELECT doc_key, 'threats', 1 FROM threat_records
    UNION ALL SELECT doc_key, 'remediations', 1 FROM remediation_listings
    UNION ALL SELECT doc_key, 'products', greatest(len(f.Items), 1) FROM family_records
    UNION ALL SELECT doc_key, unnest([
        'vulnerabilities', 'revisions', 'scores', 'notes', 'statuses', 'threats', 'remediations', 'products'
    ]), 0 FROM bulletins
)
SELECT doc_key, table_name, sum(n)::BIGINT AS row_count FROM stored GROUP BY ALL
