-- The highest well-formed build of each product.
SELECT
    feed_id, product_id, r.FixedBuild AS required_build,
    count(DISTINCT r.FixedBuild) OVER (PARTITION BY feed_id, product_id) AS builds, fix_id
FROM fixes
WHERE product_id IS NOT NULL AND regexp_full_match(r.FixedBuild, '[0-9]{1,9}(\.[0-9]{1,9}){0,3}')
QUALIFY row_number() OVER (
    PARTITION BY feed_id, product_id
    ORDER BY list_resize(split(r.FixedBuild, '.')::INT[], 4, 0) DESC, r.FixedBuild DESC, fix_id NULLS LAST
) = 1
