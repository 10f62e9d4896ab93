-- One row per threat; its key is never null.
SELECT
    doc_id, doc_key, cve AS Threats_CVE,
    coalesce(list_aggregate(r.ProductID, 'string_agg', '; '), '') AS Threats_ProductID,
    r.Type AS Threats_Type, r.Description.Value AS Threats_Description_Value
FROM threat_records
