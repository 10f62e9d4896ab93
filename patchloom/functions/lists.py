"""Column expressions for arrays. A null array is treated as empty throughout."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_size,
    call_function,
    coalesce,
    col,
    collect_set,
    explode_outer,
    expr,
    flatten,
    lit,
    pmod,
    size,
    sort_array,
    transform,
    when,
)

# Delimiter for the IDs in a product key and for any array rendered as a string.
SEPARATOR = "; "
# At this bucket size, a linear scan in generated code is faster than splitting the array further.
_ITEMS_PER_BUCKET = 32


def fill_missing_lists(items: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(items, array())


def at_least_one(items: Column) -> Column:
    """Replace an empty array with a single null element, matching outer join semantics."""
    return when(size(items) > 0, items).otherwise(array(lit(None)))


def product_key(ids: Column | str) -> Column:
    """Build a join key by concatenating the non-null product IDs in order. A null array yields a null key."""
    return array_join(ids, SEPARATOR)


def length(items: Column | str) -> Column:
    """Return the number of elements as a bigint."""
    return coalesce(array_size(items), lit(0)).cast("bigint")


def flatten_non_null(arrays: Column | str) -> Column:
    """Flatten an array of arrays, skipping null inner arrays, which would make ``flatten`` return null."""
    return flatten(array_compact(arrays))


def join_distinct_values(column: Column | str) -> Column:
    """Aggregate a group's distinct non-null strings into a sorted, delimited string, or null if there are none."""
    distinct_values = collect_set(column)
    return when(
        size(distinct_values) > 0, array_join(sort_array(distinct_values), SEPARATOR)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``; Spark would otherwise recompute it at each use in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def _build_grouping_sql(array_sql: str, key_sql: str, result_sql: str) -> str:
    """Build SQL that groups an array by ``key_sql`` and evaluates ``result_sql`` for each group.

    ``result_sql`` may use the placeholders ``{members}`` (the group's elements) and ``{first}`` (its first index).

    Indices are sorted by key and split where the key changes. This is O(n log n), whereas filtering the array once per
    key would be quadratic. The three outer lambdas only bind a value, like :func:`let`.
    """
    sorted_keys = f"sort_array(transform(items, (item, at) -> struct({key_sql} AS key, at AS at)))"
    is_boundary = "at IN (0, size(sorted)) OR get(sorted, at).key IS DISTINCT FROM get(sorted, at - 1).key"
    members = "transform(sequence(borders[number], next_border - 1), at -> items[sorted[at].at])"
    result_sql = result_sql.format(members=members, first="sorted[borders[number]].at")
    return f"""
        transform(array(coalesce({array_sql}, array())), items ->
            transform(array({sorted_keys}), sorted ->
                transform(array(filter(sequence(0, size(sorted)), at -> {is_boundary})), borders ->
                    transform(slice(borders, 2, size(sorted)), (next_border, number) -> {result_sql})
                )[0]
            )[0]
        )[0]
    """


def group_by_field(array_col: str, field: str) -> Column:
    """Group the elements of ``array_col`` by ``field``, preserving order within each group. Nulls compare equal."""
    return expr(_build_grouping_sql(array_col, f"item.{field}", "{members}"))


def build_ordered_groups_sql(array_sql: str, key_sql: str) -> str:
    """Build SQL like :func:`group_by_field`, with groups ordered by first occurrence.

    ``key_sql`` is a SQL expression over ``item``.
    """
    return f"sort_array({_build_grouping_sql(array_sql, key_sql, 'struct({first} AS at, {members} AS own)')}).own"


def build_hash_table(items: Column, key_sql: str = "item") -> Column:
    """Split an array into hash buckets so that :func:`lookup_bucket` can find a key without a full scan.

    ``key_sql`` is a SQL expression over ``item``. Each item and each bucket boundary is encoded as one integer, so a
    single sort orders them all. Using a SQL string takes one JVM call instead of hundreds.
    """
    num_buckets = f"((size(items) + {_ITEMS_PER_BUCKET - 1}) div {_ITEMS_PER_BUCKET})"
    base = "(size(items) + 1L)"
    item_codes = f"transform(items, (item, at) -> pmod(hash({key_sql}), {num_buckets}) * {base} + at + 1)"
    bucket_codes = (
        "slice(codes, borders[number] + 2, next_border - borders[number] - 1)"
    )
    bucket_items = f"transform({bucket_codes}, code -> items[code % {base} - 1])"
    bucketize = expr(f"""
        items -> if(size(items) <= {_ITEMS_PER_BUCKET}, array(items),
            transform(array(sort_array(concat({item_codes}, sequence(0L, {num_buckets} * {base}, {base})))), codes ->
                transform(array(filter(sequence(0, size(codes) - 1), at -> codes[at] % {base} = 0)), borders ->
                    transform(slice(borders, 2, size(codes)), (next_border, number) -> {bucket_items})
                )[0]
            )[0]
        )
    """)
    return call_function("transform", array(fill_missing_lists(items)), bucketize)[0]


def deduplicate_records(records: Column) -> Column:
    """Deduplicate an array without preserving order. ``array_distinct`` is quadratic, so it runs per hash bucket."""
    return flatten(
        transform(build_hash_table(records), lambda bucket: array_distinct(bucket))
    )


def lookup_bucket(hash_table_col: str, key: Column | str) -> Column:
    """Return the :func:`build_hash_table` bucket with all items matching ``key``. It may also contain other keys."""
    return col(hash_table_col)[pmod(F.hash(key), size(hash_table_col))]


def index_by_product(records: Column) -> Column:
    """Build a hash table keyed by ``ProductID`` from records that each have a single product ID."""
    return build_hash_table(records, "item.ProductID")


def explode_candidates(hash_table_col: str, product_id_col: str) -> Column:
    """Explode a product's bucket from an :func:`index_by_product` table, or emit one null if no record matches."""
    candidates = lookup_bucket(hash_table_col, product_id_col)
    return explode_outer(
        when(array_contains(candidates["ProductID"], col(product_id_col)), candidates)
    )
