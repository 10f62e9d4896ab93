-- One row per revision.
SELECT
    doc_id, doc_key, cve AS RevisionHistory_CVE, r.Number AS RevisionHistory_Number, r.Date AS RevisionHistory_Date,
    r.Description.Value AS RevisionHistory_Description_Value
FROM revision_records
