-- Every phrase of up to three words is counted and scored, with no bounds.
WITH
pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^ \t]+') AS words
    FROM (
        SELECT
            coalesce(lang, 'und') AS lang,
            unnest(regexp_split_to_array(
                translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
            )) AS piece
        FROM documents
    )
),
runs AS (SELECT lang, unnest(words) AS x, unnest(words[2:]) AS y, unnest(words[3:]) AS z FROM pieces),
totals AS (SELECT lang, count(*) AS n FROM runs GROUP BY lang),
counts AS (
    SELECT lang, phrase, count(*) AS a, string_split(phrase, ' ') AS words
    FROM (SELECT lang, unnest([x, x || ' ' || y, x || ' ' || y || ' ' || z]) AS phrase FROM runs)
    WHERE phrase IS NOT NULL
    GROUP BY lang, phrase
    HAVING a >= 10
),
scored AS (
    SELECT c.lang, c.phrase, c.a, l.a AS l, r.a AS r, 1000000::HUGEINT * c.a * c.a // (l.a::HUGEINT * r.a) AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM counts) c
    JOIN counts l ON l.lang = c.lang AND l.phrase = array_to_string(c.words[:cut], ' ')
    JOIN counts r ON r.lang = c.lang AND r.phrase = array_to_string(c.words[cut + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, cut) = 1
),
longer AS (
    SELECT lang, array_to_string(unnest([words[:2], words[2:]]), ' ') AS phrase, a FROM counts WHERE len(words) = 3
)
SELECT
    lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score::BIGINT AS score
FROM scored s JOIN totals USING (lang)
WHERE NOT EXISTS (FROM longer o WHERE o.lang = s.lang AND o.phrase = s.phrase AND 100 * o.a >= 50 * s.a)
QUALIFY rank <= 2000
