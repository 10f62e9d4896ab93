-- The size of each feed's newest usable download of every month.
SELECT
    feed_id, doc_key, len(vulnerability) AS entries, len(list_distinct([e.CVE FOR e IN vulnerability])) AS cves,
    coalesce(len(family_list), 0) AS families, coalesce(len(flatten([f.Items FOR f IN family_list])), 0) AS leaves
FROM (SELECT *, flatten([branch.Items FOR branch IN producttree.Branch]) AS family_list FROM downloads WHERE is_current)
