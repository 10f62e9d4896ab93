-- Remediations per product, once, without their files.
SELECT DISTINCT
    doc_id, doc_key, cve AS Remediations_CVE, product_id AS Remediations_ProductID, r.Type AS Remediations_Type,
    r.Description.Value AS Remediations_Description_Value, r.Date AS Remediations_Date, r.URL AS Remediations_URL,
    r.Supercedence AS Remediations_Supercedence, r.FixedBuild AS Remediations_FixedBuild,
    r.RestartRequired.Value AS Remediations_RestartRequired_Value
FROM remediation_listings
