"""Flat tables derived from a bulletin: its entries, their six child lists and its products.

Bulletins are DataFrames with a ``vulnerability`` and/or ``producttree`` column. Their other columns identify
the document and are propagated to every output row. None of these transformations shuffle.
"""

from collections.abc import Iterable
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    element_at,
    explode,
    explode_outer,
    flatten,
    inline,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import StructType

from patchloom.functions.lists import (
    at_least_one,
    flatten_non_null,
    deduplicate_records,
    fill_missing_lists,
    group_by_field,
    length,
    product_key,
)
from patchloom.functions.tree import families
from patchloom.operators.nested import (
    drop_columns,
    get_flattened_fields,
    flatten_structs,
    prefix_columns,
    unnest,
)
from patchloom.schema import (
    DEFAULT_FAMILY,
    ENTRY_SCHEMA,
    NOTES,
    REMEDIATIONS,
    REVISIONS,
    SCORES,
    SECTIONS,
    STATUSES,
    THREATS,
)
from patchloom.sources.tables import load_archive

EntryWindow = tuple[int, int]

CHILD_LISTS = (REVISIONS, NOTES, STATUSES, SCORES, THREATS, REMEDIATIONS)
HEADLINE_FIELDS = ("CVE", "Title", "CWE")
REMEDIATION_FIELDS = tuple(
    f"{REMEDIATIONS}.{name}"
    for name in ENTRY_SCHEMA[REMEDIATIONS].dataType.elementType.names
    if name != "AffectedFiles"
)

# Encode each list's product ids as a single value. A threat without products is general, so it still gets a key.
PRODUCT_ID_ENCODERS = {
    SCORES: product_key,
    THREATS: lambda ids: product_key(fill_missing_lists(ids)),
    STATUSES: to_json,
}


def get_document_columns(bulletins: DataFrame) -> list[str]:
    """Return the columns that identify a document, excluding its content sections."""
    return [name for name in bulletins.columns if name not in SECTIONS]


def slice_entries(bulletins: DataFrame, window: EntryWindow | None) -> DataFrame:
    """Keep each bulletin's entries at zero-based positions ``start <= position < stop``, or all if no window is given."""
    if window is None:
        return bulletins
    start, stop = window
    if not 0 <= start <= stop:
        raise ValueError(f"an entry window needs 0 <= start <= stop, got {window}")
    return bulletins.withColumn(
        "vulnerability", F.slice("vulnerability", start + 1, stop - start)
    )


def group_entries_by_cve() -> Column:
    """Group a bulletin's entries into one array per CVE, plus one for entries with a null CVE."""
    return group_by_field("vulnerability", "CVE")


def select_entry_fields(bulletins: DataFrame, field_names: Iterable[str]) -> DataFrame:
    """Project the entries to the given fields, in a form that Spark can push down to a Parquet scan."""
    fields = (col("vulnerability")[name].alias(name) for name in field_names)
    return bulletins.withColumn("vulnerability", arrays_zip(*fields))


def entries(bulletins: DataFrame, window: EntryWindow | None = None) -> DataFrame:
    """Return one row per entry, with its ``entry_index`` in the bulletin and its fields still nested."""
    document_cols = get_document_columns(bulletins)
    exploded_df = slice_entries(bulletins, window).selectExpr(
        *document_cols, "posexplode(vulnerability) AS (at, entry)"
    )
    return exploded_df.selectExpr(
        *document_cols, f"at + {window[0] if window else 0} AS entry_index", "entry.*"
    )


def explode_cve_groups(bulletins: DataFrame) -> DataFrame:
    """Return one row per bulletin and ``cve`` (including null), with its entries in ``members``."""
    members = explode(group_entries_by_cve()).alias("members")
    return bulletins.select(*get_document_columns(bulletins), members).selectExpr(
        "*", "members[0].CVE AS cve"
    )


def get_last_entries(bulletins: DataFrame) -> DataFrame:
    """Return the last ``entry`` for each bulletin and non-null CVE."""
    last_entries = transform(
        group_entries_by_cve(), lambda cve_entries: element_at(cve_entries, -1)
    )
    return bulletins.select(
        *get_document_columns(bulletins), explode(last_entries).alias("entry")
    ).filter("entry.CVE IS NOT NULL")


def build_entry_table(
    bulletins: DataFrame, window: EntryWindow | None = None
) -> DataFrame:
    """Return one flattened row per entry, excluding acknowledgments and child lists."""
    return flatten_structs(
        drop_columns(entries(bulletins, window), "Acknowledgments", *CHILD_LISTS)
    )


def explode_child_records(bulletins: DataFrame, list_name: str) -> DataFrame:
    """Explode a child list into one flattened row per record, with its entry's ``CVE``. Nested arrays stay intact."""
    return unnest(
        entries(bulletins), list_name, [*get_document_columns(bulletins), "CVE"]
    )


def build_child_table(bulletins: DataFrame, list_name: str) -> DataFrame:
    """Convert a child list to a table whose columns are prefixed with the list's name.

    Product lists are encoded as a single value. Remediations are instead exploded to one row per product, or
    one row with a null id if they list no products.
    """
    records_df = explode_child_records(bulletins, list_name)
    if list_name == REMEDIATIONS:
        records_df = records_df.withColumn("ProductID", explode_outer("ProductID"))
    elif list_name in PRODUCT_ID_ENCODERS:
        records_df = records_df.withColumn(
            "ProductID", PRODUCT_ID_ENCODERS[list_name](col("ProductID"))
        )
    return prefix_columns(
        records_df, f"{list_name}_", spare=get_document_columns(bulletins)
    )


def get_record_schema(bulletins: DataFrame, *list_names: str) -> StructType:
    """Return the schema of the bulletins' entries, or of the records in the given child list."""
    return reduce(
        lambda schema, name: schema[name].dataType.elementType,
        ("vulnerability", *list_names),
        bulletins.schema,
    )


def flatten_record(record: Column, schema: StructType, product_id: Column) -> Column:
    """Flatten a record, dropping its file list and replacing its product list with ``product_id``.

    A null record becomes a struct of nulls, and a null ``Description`` is equivalent to one with a null ``Value``.
    """
    columns = {
        name: product_id if name == "ProductID" else reduce(getitem, path, record)
        for name, (path, _) in get_flattened_fields(schema).items()
        if path[0] != "AffectedFiles"
    }
    return struct(*(column.alias(name) for name, column in columns.items()))


def expand_per_product(records: Column, schema: StructType) -> Column:
    """Apply :func:`flatten_record` to each record once per listed product, or once with a null id if it lists none."""

    def expand_record(record: Column) -> Column:
        return transform(
            at_least_one(record["ProductID"]),
            lambda product_id: flatten_record(record, schema, product_id),
        )

    return flatten(transform(records, expand_record))


def build_distinct_remediation_table(bulletins: DataFrame) -> DataFrame:
    """Return each bulletin's distinct remediations per CVE and product, ignoring their file lists."""
    document_cols = get_document_columns(bulletins)
    product_remediations = expand_per_product(
        flatten_non_null(f"members.{REMEDIATIONS}"),
        get_record_schema(bulletins, REMEDIATIONS),
    )
    distinct_df = explode_cve_groups(bulletins).select(
        *document_cols,
        col("cve").alias("CVE"),
        inline(deduplicate_records(product_remediations)),
    )
    return prefix_columns(distinct_df, f"{REMEDIATIONS}_", spare=document_cols)


def _explode_family_leaves(bulletins: DataFrame, family: str | None) -> DataFrame:
    document_cols = get_document_columns(bulletins)
    families_df = bulletins.select(
        *document_cols, explode(families(family)).alias("family")
    )
    return families_df.selectExpr(
        *document_cols, "family.Name AS family", "explode_outer(family.Items) AS leaf"
    )


def build_product_table(bulletins: DataFrame) -> DataFrame:
    """Return one row per product tree leaf. A family without leaves yields one row with a null product."""
    product_exprs = ["leaf.ProductID AS product_id", "leaf.Value AS product_name"]
    return _explode_family_leaves(bulletins, None).selectExpr(
        *get_document_columns(bulletins), "family", *product_exprs
    )


def build_family_table(bulletins: DataFrame, family: str = DEFAULT_FAMILY) -> DataFrame:
    """Return the leaves of the family whose name exactly matches ``family``, as ``ProductTree_`` columns."""
    leaves_df = _explode_family_leaves(bulletins, family)
    return flatten_structs(
        leaves_df.selectExpr(*get_document_columns(bulletins), "leaf AS ProductTree")
    )


def load_documents(
    spark: SparkSession, data_dir: str, fields: tuple[str, ...] = (), tree: bool = False
) -> DataFrame:
    """Load the full archive, keeping only ``doc_id`` and ``doc_key`` as document identifiers."""
    return load_archive(spark, data_dir, fields, tree).drop("feed_id", "fetched_at")


def _load_child_table(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    return build_child_table(
        load_documents(spark, data_dir, ("CVE", list_name)), list_name
    )


def vulnerabilities(
    spark: SparkSession, data_dir: str, window: EntryWindow | None = None
) -> DataFrame:
    """Return archived entries with their position, title and CWE, optionally limited to a window of positions."""
    entries_df = build_entry_table(
        load_archive(spark, data_dir, HEADLINE_FIELDS), window
    )
    return entries_df.select(
        "doc_id",
        "entry_index",
        "feed_id",
        "doc_key",
        "CVE",
        "Title_Value",
        "CWE_ID",
        "CWE_Value",
    )


def revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revision history of every archived entry. Numbers and dates remain strings, even if malformed."""
    return _load_child_table(spark, data_dir, REVISIONS)


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every archived score set, with its product list encoded as a join key."""
    return _load_child_table(spark, data_dir, SCORES)


def notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every archived note in full. Notes are excluded from the report."""
    return _load_child_table(spark, data_dir, NOTES)


def statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every archived product status, with its product list serialized as compact JSON."""
    return _load_child_table(spark, data_dir, STATUSES)


def threats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every archived threat, including general threats, which have an empty product key."""
    return _load_child_table(spark, data_dir, THREATS)


def remediations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per archived remediation and listed product, with the number of affected files."""
    remediations_df = _load_child_table(spark, data_dir, REMEDIATIONS)
    return remediations_df.withColumn(
        "affected_files", length("Remediations_AffectedFiles")
    ).drop("Remediations_AffectedFiles")


def distinct_remediations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated archived remediations per product, ignoring their file lists."""
    return build_distinct_remediation_table(
        load_documents(spark, data_dir, ("CVE", *REMEDIATION_FIELDS))
    )


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every archived product tree, flattened to one row per family and product."""
    return build_product_table(load_documents(spark, data_dir, tree=True))


def family_products(
    spark: SparkSession, data_dir: str, family: str = DEFAULT_FAMILY
) -> DataFrame:
    """Return the id-to-name lookup table of one product family for every archived bulletin."""
    return build_family_table(load_documents(spark, data_dir, tree=True), family)
