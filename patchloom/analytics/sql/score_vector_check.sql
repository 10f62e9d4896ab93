-- The CVSS 3.1 base score of each vector, beside the published one.
WITH
parsed AS (
    SELECT doc_id, entry_index, (place - 1)::INT AS set_index, r.BaseScore AS base_score, regexp_extract(
        r.Vector,
        '^CVSS:3\.1/AV:([NALP])/AC:([LH])/PR:([NLH])/UI:([NR])/S:([UC])/C:([HLN])/I:([HLN])/A:([HLN])(?:/|$)',
        ['av', 'ac', 'pr', 'ui', 's', 'c', 'i', 'a']
    ) AS v
    FROM (SELECT *, unnest(e.CVSSScoreSets) AS r, generate_subscripts(e.CVSSScoreSets, 1) AS place FROM entries)
),
weighed AS (
    SELECT
        *,
        MAP {'H': 0.56, 'L': 0.22, 'N': 0}::MAP(TEXT, DOUBLE) AS harm,
        1 - (1 - harm[v.c]) * (1 - harm[v.i]) * (1 - harm[v.a]) AS x,
        if(v.s = 'C', 7.52 * (x - 0.029) - 3.25 * pow(x - 0.02, 15), 6.42 * x) AS impact,
        8.22::DOUBLE * (MAP {'N': 0.85, 'A': 0.62, 'L': 0.55, 'P': 0.2})[v.av] * if(v.ac = 'L', 0.77, 0.44)
            * CASE v.pr WHEN 'N' THEN 0.85 WHEN 'L' THEN if(v.s = 'C', 0.68, 0.62) ELSE if(v.s = 'C', 0.5, 0.27) END
            * if(v.ui = 'N', 0.85, 0.62) AS exploitability,
        least((impact + exploitability) * if(v.s = 'C', 1.08, 1), 10)::DECIMAL(9, 5) AS unrounded
    FROM parsed
)
SELECT
    doc_id, entry_index, set_index, base_score,
    CASE WHEN impact > 0 THEN ceil(unrounded * 10)::DOUBLE / 10 WHEN impact <= 0 THEN 0 END AS computed_score,
    CASE
        WHEN computed_score IS NULL THEN 'bad_vector'
        WHEN base_score IS NULL THEN 'no_score'
        WHEN abs(base_score - computed_score) <= 0.001 THEN 'agrees'
        ELSE 'differs'
    END AS verdict
FROM weighed
