"""Normalize and deduplicate bulletins so that the report neither drops shared scores nor fans out on duplicates.

All transformations sort arrays within a bulletin's row, so there is no shuffle and no quadratic step.
Merged records keep the position of their first occurrence, which makes cleaning idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, expr, lit
from pyspark.sql.types import ArrayType, DataType, StructType

from patchloom.functions.lists import build_ordered_groups_sql, length
from patchloom.plans.flat_tables import entries
from patchloom.schema import (
    ENTRY_SCHEMA,
    NOTES,
    REMEDIATIONS,
    REVISIONS,
    SCORES,
    STATUSES,
    THREATS,
    ALL_ENTRY_FIELDS,
)
from patchloom.sources.scratch import create_scratch_folder, create_table
from patchloom.sources.tables import ARCHIVE_TABLE, load_archive

_SPLIT_LISTS = (SCORES, THREATS, REMEDIATIONS)
_COUNTED_LISTS = {
    REVISIONS: "revisions",
    NOTES: "notes",
    STATUSES: "statuses",
    SCORES: "score_sets",
    THREATS: "threats",
    REMEDIATIONS: "remediations",
}


def _normalize_cve_sql(entry_sql: str) -> str:
    return f"nullif(upper(trim({entry_sql}.CVE)), '')"


def _fill_nulls_sql(value_sql: str, data_type: DataType, **overrides: str) -> str:
    """Build SQL that replaces null arrays with empty arrays and null structs with structs of nulls.

    ``overrides`` maps top-level field names to replacement SQL expressions.
    """
    if isinstance(data_type, StructType):
        fields = {
            field.name: _fill_nulls_sql(f"{value_sql}.{field.name}", field.dataType)
            for field in data_type
        }
        return f"named_struct({', '.join(f'{name!r}, {overrides.get(name, sql)}' for name, sql in fields.items())})"
    return (
        f"coalesce({value_sql}, array())"
        if isinstance(data_type, ArrayType)
        else value_sql
    )


def _flatten_lists_sql(arrays_sql: str) -> str:
    return f"array_compact(flatten(array_compact({arrays_sql})))"


def _merge_list_sql(name: str, schema: StructType) -> str:
    """Build SQL that merges and deduplicates one child array across the entries in ``members``."""
    flattened = _flatten_lists_sql(f"members.{name}")
    if name in _SPLIT_LISTS:
        singleton_ids = "transform(array_compact(record.ProductID), id -> array(id))"
        id_arrays = f"if(exists(record.ProductID, id -> id IS NOT NULL), {singleton_ids}, array(array()))"
        per_product = f"transform({id_arrays}, ids -> {_fill_nulls_sql('record', schema, ProductID='ids')})"
        records = f"flatten(transform({flattened}, record -> {per_product}))"
    else:
        records = (
            f"transform({flattened}, record -> {_fill_nulls_sql('record', schema)})"
        )
    file_names = "array_distinct(array_compact(flatten(equal.AffectedFiles).FileName))"
    merged = _fill_nulls_sql(
        "equal[0]",
        schema,
        AffectedFiles=f"transform({file_names}, name -> named_struct('FileName', name))",
    )
    return f"transform({build_ordered_groups_sql(records, _fill_nulls_sql('item', schema, AffectedFiles='0'))}, equal -> {merged})"


def _merge_field_sql(name: str, data_type: DataType) -> str:
    """Build SQL that merges one field across the entries in ``members``. For structs, take the first populated one."""
    if isinstance(data_type, ArrayType):
        return _merge_list_sql(name, data_type.elementType)
    if isinstance(data_type, StructType):
        has_value = " OR ".join(f"own.{field} IS NOT NULL" for field in data_type.names)
        return f"get(filter(members.{name}, own -> {has_value}), 0)"
    return _normalize_cve_sql("members[0]")


def cleaned(bulletins: DataFrame) -> DataFrame:
    """Merge each bulletin's entries by trimmed, uppercased CVE and drop entries without a CVE.

    Records from entries with the same CVE are combined. Score sets, threats and remediations are split into one record
    per product, and records are then deduplicated. Remediations that differ only in their affected files are merged
    into one with the union of those files.
    """
    merged_fields = ", ".join(
        f"{field.name!r}, {_merge_field_sql(field.name, field.dataType)}"
        for field in ENTRY_SCHEMA
    )
    valid_entries = (
        f"filter(vulnerability, entry -> {_normalize_cve_sql('entry')} IS NOT NULL)"
    )
    grouped_df = bulletins.withColumn(
        "vulnerability",
        expr(build_ordered_groups_sql(valid_entries, _normalize_cve_sql("item"))),
    )
    return grouped_df.withColumn(
        "vulnerability",
        expr(f"transform(vulnerability, members -> named_struct({merged_fields}))"),
    )


def get_rejected_entries(bulletins: DataFrame) -> DataFrame:
    """Return each full ``entry`` dropped by :func:`cleaned`, with its ``doc_id`` and original ``entry_index``."""
    entries_df = bulletins.selectExpr(
        "doc_id", "posexplode(vulnerability) AS (entry_index, entry)"
    )
    return entries_df.filter(f"{_normalize_cve_sql('entry')} IS NULL")


def count_entry_records(bulletins: DataFrame) -> DataFrame:
    """Return each entry's title, record counts and affected file count."""
    file_count = aggregate(
        f"{REMEDIATIONS}.AffectedFiles",
        lit(0).cast("long"),
        lambda acc, x: acc + length(x),
    )
    return entries(bulletins).select(
        "doc_id",
        col("CVE").alias("cve"),
        "entry_index",
        col("Title.Value").alias("title"),
        *(length(name).alias(column) for name, column in _COUNTED_LISTS.items()),
        file_count.alias("affected_files"),
    )


def clean_bulletins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a cleaned copy of the archive, quarantine entries without a CVE, and return record counts per entry.

    Other jobs can use the output as their ``data_dir``. It must not already contain ``bulletins`` or ``quarantine``.
    """
    target_dir = output_dir or create_scratch_folder(spark, "clean")
    archive = load_archive(spark, data_dir, ALL_ENTRY_FIELDS, tree=True)
    cleaned_df = create_table(cleaned(archive), f"{target_dir}/{ARCHIVE_TABLE}.parquet")
    create_table(get_rejected_entries(archive), f"{target_dir}/quarantine.parquet")
    return count_entry_records(cleaned_df)
