-- One flat row per entry.
SELECT
    doc_id, entry_index, feed_id, doc_key, cve AS "CVE",
    e.Title.Value AS Title_Value, e.CWE.ID AS CWE_ID, e.CWE.Value AS CWE_Value
FROM entries
