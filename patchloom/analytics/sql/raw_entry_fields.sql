-- Every value of every raw entry, found by descending one object at a time.
WITH RECURSIVE visited AS (
    SELECT
        fetch_id, (generate_subscripts(items, 1) - 1)::INT AS entry_index,
        NULL::TEXT AS field_name, unnest(items) AS value
    FROM (SELECT fetch_id, (document -> '$.Vulnerability')::JSON[] AS items FROM downloads)
    UNION ALL
    SELECT fetch_id, entry_index, concat_ws('_', field_name, member.key), member.value
    FROM (
        SELECT *, unnest(map_entries(if(json_type(value) = 'OBJECT', value, NULL)::MAP(TEXT, JSON))) AS member
        FROM visited
    )
)
SELECT
    fetch_id, entry_index, field_name, kind AS json_type,
    if(kind IN ('string', 'boolean'), value ->> '$', NULL) AS text_value,
    CASE kind WHEN 'number' THEN value::DOUBLE WHEN 'array' THEN json_array_length(value) END AS number_value
FROM (
    SELECT *, CASE
        WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN json_type(value) = 'VARCHAR' THEN 'string'
        ELSE coalesce(lower(json_type(value)), 'null')
    END AS kind
    FROM visited
)
WHERE field_name IS NOT NULL AND kind <> 'object'
