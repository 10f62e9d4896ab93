-- The report as ordinary joins of flat tables. It expects "documents" (copy_id, doc_key, family, producttree,
-- vulnerability) and one row of "rules" (by_cve, dedupe).
flat_entries AS (
    SELECT copy_id, doc_key, e, e.CVE AS CVE, e.Title.Value AS Title_Value, e.CWE.ID AS CWE_ID, e.CWE.Value AS CWE_Value
    FROM (SELECT copy_id, doc_key, unnest(vulnerability) AS e FROM documents)
),
scopes AS (SELECT copy_id, doc_key, e, CVE, if((SELECT by_cve FROM rules), CVE, '') AS scope FROM flat_entries),
flat_scores AS (
    SELECT
        copy_id, CVE,
        if(r.ProductID IS NULL, NULL, coalesce(list_aggregate(r.ProductID, 'string_agg', '; '), ''))
            AS CVSSScoreSets_ProductID,
        r.BaseScore AS CVSSScoreSets_BaseScore, r.TemporalScore AS CVSSScoreSets_TemporalScore,
        r.Vector AS CVSSScoreSets_Vector
    FROM (SELECT copy_id, CVE, unnest(e.CVSSScoreSets) AS r FROM scopes)
),
flat_revisions AS (
    SELECT
        copy_id, CVE, r.Number AS RevisionHistory_Number, r.Date AS RevisionHistory_Date,
        r.Description.Value AS RevisionHistory_Description_Value
    FROM (SELECT copy_id, CVE, unnest(e.RevisionHistory) AS r FROM scopes)
),
flat_statuses AS (
    SELECT copy_id, CVE, to_json(r.ProductID)::TEXT AS ProductStatuses_ProductID, r.Type AS ProductStatuses_Type
    FROM (SELECT copy_id, CVE, unnest(e.ProductStatuses) AS r FROM scopes)
),
flat_threats AS (
    SELECT
        copy_id, scope, coalesce(list_aggregate(r.ProductID, 'string_agg', '; '), '') AS Threats_ProductID,
        r.Type AS Threats_Type, r.Description.Value AS Threats_Description_Value
    FROM (SELECT copy_id, scope, unnest(e.Threats) AS r FROM scopes)
),
listed_remediations AS (
    SELECT
        copy_id, doc_key, CVE, scope, unnest(if(len(r.ProductID) > 0, r.ProductID, [NULL])) AS Remediations_ProductID,
        r.Type AS Remediations_Type, r.Description.Value AS Remediations_Description_Value,
        r.Date AS Remediations_Date, r.URL AS Remediations_URL, r.Supercedence AS Remediations_Supercedence,
        r.FixedBuild AS Remediations_FixedBuild, r.RestartRequired.Value AS Remediations_RestartRequired_Value
    FROM (SELECT copy_id, doc_key, CVE, scope, unnest(e.Remediations) AS r FROM scopes)
),
flat_remediations AS (
    SELECT DISTINCT * FROM listed_remediations WHERE (SELECT dedupe FROM rules)
    UNION ALL
    SELECT * FROM listed_remediations WHERE NOT (SELECT dedupe FROM rules)
),
flat_products AS (
    SELECT copy_id, leaf.ProductID AS CVSSScoreSets_ProductID, leaf.Value AS ProductTree_Value
    FROM (
        SELECT copy_id, unnest(f.Items) AS leaf
        FROM (
            SELECT copy_id, family, unnest(branch.Items) AS f
            FROM (SELECT copy_id, family, unnest(producttree.Branch) AS branch FROM documents)
        )
        WHERE f.Name = family
    )
),
with_scores AS (SELECT * EXCLUDE (e) FROM flat_entries LEFT JOIN flat_scores USING (copy_id, CVE)),
with_revisions AS (FROM with_scores LEFT JOIN flat_revisions USING (copy_id, CVE)),
with_statuses AS (FROM with_revisions LEFT JOIN flat_statuses USING (copy_id, CVE)),
with_threats AS (
    SELECT w.*, t.* EXCLUDE (copy_id, scope)
    FROM (SELECT *, if((SELECT by_cve FROM rules) OR CVE IS NULL, CVE, '') AS scope FROM with_statuses) w
    LEFT JOIN flat_threats t
        ON t.copy_id = w.copy_id AND t.scope = w.scope AND t.Threats_ProductID = w.CVSSScoreSets_ProductID
),
wide AS (
    SELECT r.copy_id, r.doc_key, w.* EXCLUDE (copy_id, doc_key, scope), r.* EXCLUDE (copy_id, doc_key, CVE, scope)
    FROM with_threats w
    RIGHT JOIN flat_remediations r
        ON r.copy_id = w.copy_id AND r.scope = w.scope
        AND r.Remediations_ProductID IS NOT DISTINCT FROM w.Threats_ProductID
),
report AS (
    FROM wide JOIN flat_products USING (copy_id, CVSSScoreSets_ProductID) WHERE ProductTree_Value IS NOT NULL
)
