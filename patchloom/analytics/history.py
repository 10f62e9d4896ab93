"""Bulletin change history: revisions, reissues and renamed products."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    row_number,
    struct,
    transform,
)

from patchloom.functions.lists import flatten_non_null, deduplicate_records, length
from patchloom.functions.periods import month_start
from patchloom.functions.versions import version_sort_key
from patchloom.operators.nested import with_column_evaluated_once
from patchloom.operators.ordered import with_previous
from patchloom.plans.flat_tables import (
    explode_cve_groups,
    get_last_entries,
    build_product_table,
)
from patchloom.plans.report import (
    REPORT_FIELDS,
    STANDARD_RULES,
    ReportSettings,
    build_report,
)
from patchloom.schema import FEED_MONTH_KEY, REVISIONS, SCORES, ALL_ENTRY_FIELDS
from patchloom.sources.scratch import create_scratch_folder, overwrite_table
from patchloom.sources.tables import load_archive, load_latest_copies

REVISION_GROUPS = 2


def get_latest_revisions(bulletins: DataFrame) -> DataFrame:
    """Return the distinct revision count and the numerically highest revision per bulletin and CVE."""

    def to_sortable_struct(revision: Column) -> Column:
        return struct(
            version_sort_key(revision["Number"], REVISION_GROUPS).alias("height"),
            revision["Date"].alias("revision_date"),
            revision["Number"].alias("revision_number"),
            revision["Description"]["Value"].alias("description"),
        )

    history = deduplicate_records(
        transform(flatten_non_null(f"members.{REVISIONS}"), to_sortable_struct)
    )
    return (
        with_column_evaluated_once(explode_cve_groups(bulletins), "history", history)
        .filter("cve IS NOT NULL AND size(history) > 0")
        .select(
            "doc_id",
            "cve",
            length("history").alias("revisions"),
            array_max("history").alias("top"),
        )
        .select(
            "doc_id",
            "cve",
            "revisions",
            "top.revision_number",
            "top.revision_date",
            "top.description",
        )
    )


def latest_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision of each vulnerability, instead of the report's one row per revision."""
    return get_latest_revisions(load_latest_copies(spark, data_dir, ("CVE", REVISIONS)))


def _pair_consecutive_versions(archive: DataFrame) -> DataFrame:
    """Return two rows per version that has a predecessor, with ``copy_id`` set to the new and the old version's id."""
    versions = archive.select(*FEED_MONTH_KEY, "fetched_at", "doc_id")
    return (
        with_previous(
            versions,
            FEED_MONTH_KEY,
            ["fetched_at", "doc_id"],
            "doc_id",
            "previous_doc_id",
        )
        .filter("previous_doc_id IS NOT NULL")
        .selectExpr(
            "doc_id",
            "previous_doc_id",
            "stack(2, doc_id, true, previous_doc_id, false) AS (copy_id, is_new)",
        )
    )


def diff_bulletin_versions(archive: DataFrame) -> DataFrame:
    """Return the CVEs that each bulletin version added, removed or changed relative to the previous version.

    Entries are compared by a SHA-256 digest of all their fields, so only digests are shuffled.
    """
    digests = get_last_entries(archive.select("doc_id", "vulnerability")).selectExpr(
        "doc_id AS copy_id",
        "entry.CVE AS cve",
        "unhex(sha2(to_json(entry), 256)) AS digest",
        f"array_max(entry.{SCORES}.BaseScore) AS score",
    )
    change_type_expr = """
        CASE
            WHEN bool_and(is_new) THEN 'added'
            WHEN NOT bool_or(is_new) THEN 'removed'
            WHEN min(digest) <> max(digest) THEN 'changed'
        END AS difference
    """
    return (
        _pair_consecutive_versions(archive)
        .join(digests.hint("merge"), "copy_id")
        .groupBy("doc_id", "cve", "previous_doc_id")
        .agg(
            expr(change_type_expr),
            expr("max(score) FILTER (WHERE NOT is_new) AS old_score"),
            expr("max(score) FILTER (WHERE is_new) AS new_score"),
        )
        .filter("difference IS NOT NULL")
    )


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vulnerabilities added, removed or changed between consecutive versions of a monthly bulletin."""
    return diff_bulletin_versions(load_archive(spark, data_dir, ALL_ENTRY_FIELDS))


def diff_report_versions(
    archive: DataFrame, settings: ReportSettings = STANDARD_RULES
) -> DataFrame:
    """Return the report rows whose count differs from the previous version, with the delta in ``row_change``.

    Both versions of a pair are co-partitioned before being exploded, so their report rows cancel out without
    another shuffle.
    """
    documents = archive.withColumnRenamed("doc_id", "copy_id").drop("fetched_at")
    pairs = (
        _pair_consecutive_versions(archive)
        .join(documents.hint("merge"), "copy_id")
        .drop("copy_id")
        .repartition("doc_id")
    )
    report = build_report(pairs, settings)
    net_change = expr("sum(if(is_new, 1, -1)) AS row_change")
    return (
        report.groupBy(*report.drop("is_new").columns)
        .agg(net_change)
        .filter("row_change <> 0")
    )


def report_change_feed(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD_RULES
) -> DataFrame:
    """Return the report rows that each reissue adds and removes, for consumers that cannot reload a whole month."""
    return diff_report_versions(
        load_archive(spark, data_dir, REPORT_FIELDS, tree=True), settings
    )


def build_product_name_history(latest_bulletins: DataFrame) -> DataFrame:
    """Return one row per feed, product and run of months with the same name. The windows have one row per month."""
    key_cols = ["feed_id", "product_id"]
    month_window = Window.partitionBy(*key_cols).orderBy("valid_from")
    monthly_names = (
        build_product_table(
            latest_bulletins.withColumn("valid_from", month_start("doc_key"))
        )
        .dropna(subset=["valid_from", "product_id", "product_name"])
        .groupBy(*key_cols, "valid_from")
        .agg(F.min("product_name").alias("product_name"))
    )
    run_starts = monthly_names.withColumns(
        {
            "continues": lag("product_name")
            .over(month_window)
            .eqNullSafe(col("product_name")),
            "months_before": row_number().over(month_window) - 1,
            "all_months": count("*").over(Window.partitionBy(*key_cols)),
        }
    ).filter("NOT continues")
    run_end = coalesce(lead("months_before").over(month_window), "all_months")
    return run_starts.select(
        *key_cols,
        "valid_from",
        lead("valid_from").over(month_window).alias("valid_to"),
        "product_name",
        (run_end - col("months_before")).alias("months"),
    )


def product_name_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 product dimension with the validity periods of each product id's names."""
    periods = build_product_name_history(load_latest_copies(spark, data_dir, tree=True))
    return overwrite_table(
        periods,
        f"{output_dir or create_scratch_folder(spark, 'dimensions')}/product_names",
    )
