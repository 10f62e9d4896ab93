-- One row per note.
SELECT doc_id, doc_key, cve AS Notes_CVE, r.Title AS Notes_Title, r.Type AS Notes_Type, r.Value AS Notes_Value
FROM note_records
