-- The relations that the other SQL files start from. Records are unnested, and everything else is plain joins.
WITH RECURSIVE
current_docs AS (
    SELECT doc_id FROM bulletins
    QUALIFY row_number() OVER (PARTITION BY feed_id, doc_key ORDER BY fetched_at DESC, doc_id DESC) = 1
),
months AS (
    SELECT DISTINCT doc_key, try_strptime(doc_key, '%Y-%b')::DATE AS month_start FROM bulletins
    WHERE regexp_full_match(doc_key, '[0-9]{4}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)')
),
archive AS (SELECT *, doc_id IN (FROM current_docs) AS is_current FROM bulletins),
entries AS (
    SELECT doc_id, feed_id, doc_key, fetched_at, is_current, (place - 1)::INT AS entry_index, e.CVE AS cve, e
    FROM (SELECT *, unnest(vulnerability) AS e, generate_subscripts(vulnerability, 1) AS place FROM archive)
),
revision_records AS (SELECT * EXCLUDE (e), unnest(e.RevisionHistory) AS r FROM entries),
note_records AS (SELECT * EXCLUDE (e), unnest(e.Notes) AS r FROM entries),
status_records AS (SELECT * EXCLUDE (e), unnest(e.ProductStatuses) AS r FROM entries),
score_records AS (SELECT * EXCLUDE (e), unnest(e.CVSSScoreSets) AS r FROM entries),
threat_records AS (SELECT * EXCLUDE (e), unnest(e.Threats) AS r FROM entries),
remediation_records AS (SELECT * EXCLUDE (e), unnest(e.Remediations) AS r FROM entries),
status_listings AS (SELECT *, unnest(r.ProductID) AS product_id FROM status_records),
score_listings AS (SELECT *, unnest(r.ProductID) AS product_id FROM score_records),
threat_listings AS (SELECT *, unnest(r.ProductID) AS product_id FROM threat_records),
remediation_listings AS (
    SELECT *, unnest(if(len(r.ProductID) > 0, r.ProductID, [NULL])) AS product_id FROM remediation_records
),
family_records AS (
    SELECT * EXCLUDE (branch), unnest(branch.Items) AS f
    FROM (SELECT doc_id, feed_id, doc_key, fetched_at, is_current, unnest(producttree.Branch) AS branch FROM archive)
),
leaves AS (
    SELECT * EXCLUDE (f, leaf), f.Name AS family, leaf.ProductID AS product_id, leaf.Value AS product_name
    FROM (SELECT *, unnest(f.Items) AS leaf FROM family_records)
),
affected AS (
    FROM (
        SELECT * EXCLUDE (r), r.BaseScore AS base_score FROM score_listings
        UNION ALL
        SELECT * EXCLUDE (r), NULL FROM status_listings WHERE r.Type = 3
    )
    WHERE cve IS NOT NULL AND product_id IS NOT NULL
),
product_cves AS (SELECT DISTINCT feed_id, product_id, cve FROM affected WHERE is_current),
fixes AS (SELECT *, r.Description.Value AS fix_id FROM remediation_listings WHERE is_current AND r.Type = 2),
lifecycles AS (
    SELECT feed_id, cve, min(day) FILTER (NOT is_fix) AS disclosed_on, min(day) FILTER (is_fix) AS fixed_on
    FROM (
        SELECT *, if(regexp_matches(text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}'), try_cast(text[:10] AS DATE), NULL) AS day
        FROM (
            SELECT feed_id, cve, r.Date AS text, false AS is_fix FROM revision_records WHERE is_current
            UNION ALL
            SELECT feed_id, cve, r.Date, true FROM fixes
        )
    )
    WHERE cve IS NOT NULL
    GROUP BY ALL
    HAVING disclosed_on IS NOT NULL
),
supersedes AS (
    SELECT DISTINCT feed_id, fix_id AS newer, trim(piece, ' ') AS older
    FROM (SELECT feed_id, fix_id, unnest(regexp_split_to_array(r.Supercedence, '[,;]')) AS piece FROM fixes)
    WHERE older <> '' AND older <> newer
),
fix_ids AS (SELECT feed_id, fix_id FROM fixes WHERE fix_id IS NOT NULL UNION SELECT feed_id, older FROM supersedes),
lineage AS (
    SELECT feed_id, fix_id AS newer, fix_id AS older FROM fix_ids
    UNION
    SELECT l.feed_id, l.newer, s.older FROM lineage l JOIN supersedes s ON s.feed_id = l.feed_id AND s.newer = l.older
),
judged_responses AS (
    SELECT
        *,
        CASE
            WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'not_json_object'
            WHEN json_type(document, '$.Vulnerability') IS DISTINCT FROM 'ARRAY' THEN 'no_vulnerabilities'
            WHEN json_type(document, '$.ProductTree') IS DISTINCT FROM 'OBJECT' THEN 'no_product_tree'
            ELSE 'accepted'
        END AS outcome
    FROM (SELECT DISTINCT * EXCLUDE (body), if(json_valid(body), body, NULL) AS document FROM bulletin_responses)
),
downloads AS (
    SELECT
        fetch_id, feed_id, doc_key, fetched_at, document,
        row_number() OVER (PARTITION BY feed_id, doc_key ORDER BY fetched_at DESC, fetch_id DESC) = 1 AS is_current,
        from_json(
            document -> '$.ProductTree',
            '{"Branch": [{"Items": [{"Name": "TEXT", "Items": [{"ProductID": "TEXT", "Value": "TEXT"}]}]}]}'
        ) AS producttree,
        from_json(document -> '$.Vulnerability', '[{
            "CVE": "TEXT", "Title": {"Value": "TEXT"}, "CWE": {"ID": "TEXT", "Value": "TEXT"},
            "RevisionHistory": [{"Number": "TEXT", "Date": "TEXT", "Description": {"Value": "TEXT"}}],
            "Notes": [{"Type": "BIGINT"}],
            "ProductStatuses": [{"ProductID": ["TEXT"], "Type": "BIGINT"}],
            "CVSSScoreSets": [
                {"ProductID": ["TEXT"], "BaseScore": "DOUBLE", "TemporalScore": "DOUBLE", "Vector": "TEXT"}
            ],
            "Threats": [{"ProductID": ["TEXT"], "Type": "BIGINT", "Description": {"Value": "TEXT"}}],
            "Remediations": [{
                "ProductID": ["TEXT"], "Type": "BIGINT", "Description": {"Value": "TEXT"}, "Date": "TEXT",
                "URL": "TEXT", "Supercedence": "TEXT", "FixedBuild": "TEXT", "RestartRequired": {"Value": "TEXT"}
            }]
        }]') AS vulnerability
    FROM judged_responses
    WHERE outcome = 'accepted'
),
updates AS (
    SELECT *, list_max([s.BaseScore FOR s IN entry.CVSSScoreSets]) AS score
    FROM (SELECT DISTINCT ON (update_id) * FROM vuln_updates)
    WHERE published_at IS NOT NULL
),
entry_states AS (
    SELECT * EXCLUDE (e), if(change_type = 'withdraw', NULL, {
        title: e.Title.Value,
        score: list_max([s.BaseScore FOR s IN e.CVSSScoreSets]),
        fixes: coalesce(list_sort(list_distinct([r.Description.Value FOR r IN e.Remediations IF r.Type = 2])), [])
    }) AS state
    FROM (
        FROM entries QUALIFY row_number() OVER (PARTITION BY doc_id, cve ORDER BY entry_index DESC) = 1
        UNION ALL BY NAME
        SELECT * EXCLUDE (entry), entry AS e FROM updates
    )
    WHERE cve IS NOT NULL
),
listed_states AS (FROM entry_states WHERE doc_id IS NOT NULL),
announced_states AS (SELECT * EXCLUDE (doc_id, fetched_at) FROM entry_states WHERE doc_id IS NULL),
requests AS (
    SELECT *, strftime(make_timestamp(epoch_us(as_of))::DATE - 30, '%Y-%b') AS doc_key FROM report_requests
)
