-- One row per status, its product list as JSON.
SELECT
    doc_id, doc_key, cve AS ProductStatuses_CVE, to_json(r.ProductID)::TEXT AS ProductStatuses_ProductID,
    r.Type AS ProductStatuses_Type
FROM status_records
