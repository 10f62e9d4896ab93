"""Export bulletins filtered to a single product family."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    arrays_overlap,
    col,
    concat,
    sort_array,
    struct,
    transform,
)

from patchloom.functions.lists import (
    SEPARATOR,
    flatten_non_null,
    fill_missing_lists,
    length,
    let,
)
from patchloom.functions.tree import get_product_leaves
from patchloom.jobs.ingest import RECORD_COUNTS
from patchloom.plans.flat_tables import entries, get_record_schema
from patchloom.schema import (
    DEFAULT_FAMILY,
    PRODUCT_LISTS,
    SECTIONS,
    ALL_ENTRY_FIELDS,
    document_schema,
)
from patchloom.sources.month_folders import (
    JSON_LINES,
    by_month,
    read_months,
    replace_months,
)
from patchloom.sources.scratch import create_scratch_folder
from patchloom.sources.tables import load_latest_copies


def _referenced_product_ids(entry: Column) -> Column:
    return concat(
        *(
            fill_missing_lists(flatten_non_null(entry[name]["ProductID"]))
            for name in PRODUCT_LISTS
        )
    )


def _filter_records(records: Column, allowed_ids: Column) -> Column:
    """Restrict each record to ``allowed_ids``. Drop records that lose all their IDs, but keep those that had none."""

    def filter_ids(record: Column) -> Column:
        return F.filter(
            record["ProductID"],
            lambda product_id: array_contains(allowed_ids, product_id),
        )

    def should_keep(record: Column) -> Column:
        return (length(record["ProductID"]) == 0) | arrays_overlap(
            record["ProductID"], allowed_ids
        )

    return transform(
        F.filter(records, should_keep),
        lambda record: record.withField("ProductID", filter_ids(record)),
    )


def filter_to_family(bulletins: DataFrame, family: str = DEFAULT_FAMILY) -> DataFrame:
    """Filter bulletins to the family's products and the entries that reference at least one of them.

    Schema, order and duplicates are preserved.
    """
    field_names = get_record_schema(bulletins).names

    def prune_entry(entry: Column, allowed_ids: Column) -> Column:
        fields = {
            name: (
                _filter_records(entry[name], allowed_ids)
                if name in PRODUCT_LISTS
                else entry[name]
            )
            for name in field_names
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    def filter_entries(allowed_ids: Column) -> Column:
        matching = F.filter(
            "vulnerability",
            lambda entry: arrays_overlap(_referenced_product_ids(entry), allowed_ids),
        )
        return transform(matching, lambda entry: prune_entry(entry, allowed_ids))

    def prune_branch(branch: Column) -> Column:
        return branch.withField(
            "Items", F.filter(branch["Items"], lambda item: item["Name"] == family)
        )

    return bulletins.withColumns(
        {
            "producttree": col("producttree").withField(
                "Branch", transform("producttree.Branch", prune_branch)
            ),
            "vulnerability": let(
                array_compact(get_product_leaves(family)["ProductID"]), filter_entries
            ),
        }
    )


def export_documents(bulletins: DataFrame, output_dir: str) -> DataFrame:
    """Write the bulletins as JSON Lines partitioned by month, then read them back and return them."""
    column_mapping = dict(zip(SECTIONS, document_schema().names))
    documents_df = bulletins.toDF(
        *(column_mapping.get(name, name) for name in bulletins.columns)
    )
    replace_months(by_month(documents_df), output_dir, JSON_LINES, bulletins)
    return read_months(
        bulletins.sparkSession, output_dir, JSON_LINES, documents_df.schema
    ).toDF(*bulletins.columns)


def family_bulletin_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str = DEFAULT_FAMILY,
) -> DataFrame:
    """Export the current bulletins for one family as JSON and return record counts and product IDs per entry."""
    current_df = load_latest_copies(spark, data_dir, ALL_ENTRY_FIELDS, tree=True).drop(
        "fetched_at"
    )
    exported_df = export_documents(
        filter_to_family(current_df, family),
        output_dir or create_scratch_folder(spark, "family-export"),
    )
    product_ids = sort_array(
        array_distinct(_referenced_product_ids(struct(*PRODUCT_LISTS)))
    )
    return entries(exported_df).select(
        "doc_id",
        "entry_index",
        col("CVE").alias("cve"),
        *(length(name).alias(RECORD_COUNTS[name]) for name in PRODUCT_LISTS),
        array_join(product_ids, SEPARATOR).alias("product_ids"),
    )
