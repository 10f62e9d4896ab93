-- Every child record as a flat row, so that merging and splitting become counts of distinct rows.
WITH
named AS (SELECT doc_id, upper(trim(cve, ' ')) AS name, entry_index, e FROM entries WHERE trim(cve, ' ') <> ''),
records AS (
    SELECT doc_id, name, unnest(flatten([
        [
            {list: 'revisions', body: json_array(r.Number, r.Date, r.Description.Value), ids: [], files: []}
            FOR r IN e.RevisionHistory IF r IS NOT NULL
        ],
        [{list: 'notes', body: to_json(r), ids: [], files: []} FOR r IN e.Notes IF r IS NOT NULL],
        [
            {list: 'statuses', body: json_array(coalesce(r.ProductID, []), r.Type), ids: [], files: []}
            FOR r IN e.ProductStatuses IF r IS NOT NULL
        ],
        [
            {list: 'scores', body: json_array(r.BaseScore, r.TemporalScore, r.Vector), ids: r.ProductID, files: []}
            FOR r IN e.CVSSScoreSets IF r IS NOT NULL
        ],
        [
            {list: 'threats', body: json_array(r.Type, r.Description.Value), ids: r.ProductID, files: []}
            FOR r IN e.Threats IF r IS NOT NULL
        ],
        [
            {
                list: 'remediations',
                body: json_array(
                    r.Type, r.Description.Value, r.Date, r.URL, r.Supercedence, r.FixedBuild, r.RestartRequired.Value
                ),
                ids: r.ProductID,
                files: [f.FileName FOR f IN r.AffectedFiles]
            }
            FOR r IN e.Remediations IF r IS NOT NULL
        ]
    ]), max_depth := 2)
    FROM named
),
split AS (SELECT *, unnest(if(list_count(ids) > 0, list_distinct(ids), [NULL])) AS product_id FROM records),
kept AS (
    SELECT doc_id, name, list, len(list_distinct(flatten(list(files)))) AS files
    FROM split GROUP BY doc_id, name, list, body, product_id
),
merged AS (
    SELECT
        doc_id, name, (row_number() OVER (PARTITION BY doc_id ORDER BY min(entry_index)) - 1)::INT AS place,
        arg_min(e.Title.Value, entry_index) AS title
    FROM named GROUP BY doc_id, name
)
SELECT
    doc_id, name AS cve, place AS entry_index, title,
    count(*) FILTER (list = 'revisions') AS revisions,
    count(*) FILTER (list = 'notes') AS notes,
    count(*) FILTER (list = 'statuses') AS statuses,
    count(*) FILTER (list = 'scores') AS score_sets,
    count(*) FILTER (list = 'threats') AS threats,
    count(*) FILTER (list = 'remediations') AS remediations,
    coalesce(sum(files), 0)::BIGINT AS affected_files
FROM merged LEFT JOIN kept USING (doc_id, name)
GROUP BY ALL
