-- Each entry of each usable download, with the lengths of its lists.
SELECT
    fetch_id, (place - 1)::INT AS entry_index, e.CVE AS "CVE", e.Title.Value AS Title_Value,
    coalesce(len(e.RevisionHistory), 0) AS revisions, coalesce(len(e.Notes), 0) AS notes,
    coalesce(len(e.ProductStatuses), 0) AS statuses, coalesce(len(e.CVSSScoreSets), 0) AS score_sets,
    coalesce(len(e.Threats), 0) AS threats, coalesce(len(e.Remediations), 0) AS remediations,
    list_max([s.BaseScore FOR s IN e.CVSSScoreSets]) AS max_base_score
FROM (SELECT fetch_id, unnest(vulnerability) AS e, generate_subscripts(vulnerability, 1) AS place FROM downloads)
