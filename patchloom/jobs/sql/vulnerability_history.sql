-- Every bulletin is an event for every CVE that its month ever had.
WITH
followed AS (SELECT feed_id, doc_key, cve FROM listed_states UNION SELECT feed_id, doc_key, cve FROM announced_states),
events AS (
    SELECT
        *, state IS NOT NULL AS present, state.title AS title, state.score AS max_base_score,
        if(len(state.fixes) > 0, array_to_string(state.fixes, '; '), NULL) AS fixes
    FROM (
        SELECT f.*, b.fetched_at AS moment, b.doc_id, NULL::BIGINT AS update_id, l.state
        FROM followed f JOIN bulletins b USING (feed_id, doc_key)
        LEFT JOIN listed_states l ON l.doc_id = b.doc_id AND l.cve = f.cve
        UNION ALL
        SELECT feed_id, doc_key, cve, published_at, NULL, update_id, state FROM announced_states
    )
    QUALIFY row_number() OVER (
        PARTITION BY feed_id, doc_key, cve, moment ORDER BY doc_id DESC NULLS LAST, update_id DESC
    ) = 1
),
changes AS (
    SELECT *, {present: present, title: title, score: max_base_score, fixes: fixes} AS shown FROM events
    QUALIFY shown IS DISTINCT FROM lag(shown) OVER (PARTITION BY feed_id, doc_key, cve ORDER BY moment)
)
SELECT
    feed_id, doc_key, cve, moment AS valid_from,
    lead(moment) OVER (PARTITION BY feed_id, doc_key, cve ORDER BY moment) AS valid_to,
    doc_id, update_id, title, max_base_score, fixes
FROM changes
QUALIFY present
