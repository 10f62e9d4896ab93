-- One row per score set; a null product list has no key.
SELECT
    doc_id, doc_key, cve AS CVSSScoreSets_CVE,
    if(r.ProductID IS NULL, NULL, coalesce(list_aggregate(r.ProductID, 'string_agg', '; '), ''))
        AS CVSSScoreSets_ProductID,
    r.BaseScore AS CVSSScoreSets_BaseScore, r.TemporalScore AS CVSSScoreSets_TemporalScore,
    r.Vector AS CVSSScoreSets_Vector
FROM score_records
