"""Fix analytics: priority, required builds, affected files, time to fix and backlog."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    desc,
    desc_nulls_last,
    explode,
    explode_outer,
    expr,
    flatten,
    row_number,
    transform,
)

from patchloom.functions.lists import flatten_non_null, length
from patchloom.functions.periods import leading_date
from patchloom.functions.text import normalized
from patchloom.functions.versions import version_sort_key
from patchloom.plans.flat_tables import entries, explode_cve_groups
from patchloom.plans.listings import FIX_LISTING_FIELDS, field_paths, get_fix_records
from patchloom.schema import (
    FEED_MONTH_KEY,
    REMEDIATION_FIX,
    REMEDIATIONS,
    REVISIONS,
    SCORES,
)
from patchloom.sources.tables import load_latest_copies

BUILD_GROUPS = 4

_DATE_FIELDS = ("CVE", f"{REVISIONS}.Date", *field_paths(REMEDIATIONS, "Type", "Date"))


def _load_fixes(spark: SparkSession, data_dir: str, *extra_fields: str) -> DataFrame:
    return load_latest_copies(
        spark, data_dir, ("CVE", *FIX_LISTING_FIELDS, *extra_fields)
    )


def rank_fixes(latest_bulletins: DataFrame) -> DataFrame:
    """Rank each bulletin's fixes by the highest base score they address. No group spans more than one bulletin."""
    fixes = F.filter(
        flatten_non_null(f"members.{REMEDIATIONS}"),
        lambda fix: (fix["Type"] == REMEDIATION_FIX)
        & fix["Description"]["Value"].isNotNull(),
    )
    fix_score_expr = "array_max(filter(scores, score -> arrays_overlap(score.ProductID, fix.ProductID)).BaseScore)"
    rank_window = Window.partitionBy(*FEED_MONTH_KEY).orderBy(
        desc_nulls_last("max_base_score"), desc("cves"), "fix_id"
    )
    return (
        explode_cve_groups(latest_bulletins)
        .filter("cve IS NOT NULL")
        .withColumn("scores", flatten_non_null(f"members.{SCORES}"))
        .select(*FEED_MONTH_KEY, "cve", "scores", explode(fixes).alias("fix"))
        .groupBy(*FEED_MONTH_KEY, col("fix.Description.Value").alias("fix_id"))
        .agg(
            length(collect_set("cve")).alias("cves"),
            length(
                array_compact(array_distinct(flatten(collect_set("fix.ProductID"))))
            ).alias("products"),
            expr(f"max({fix_score_expr}) AS max_base_score"),
            expr("count_if(fix.RestartRequired.Value = 'Yes') > 0 AS restart"),
        )
        .withColumn("place", row_number().over(rank_window))
    )


def fix_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank fixes per feed and month by highest base score, with CVE and product counts and a restart flag."""
    extra_fields = (
        f"{REMEDIATIONS}.RestartRequired",
        *field_paths(SCORES, "ProductID", "BaseScore"),
    )
    return rank_fixes(_load_fixes(spark, data_dir, *extra_fields))


def find_highest_builds(bulletins: DataFrame) -> DataFrame:
    """Return the numerically highest well-formed fixed build per feed and product, with its fix id."""
    return (
        get_fix_records(bulletins)
        .withColumn("product_id", explode("ProductID"))
        .groupBy("feed_id", "product_id", "FixedBuild")
        .agg(F.min("fix_id").alias("fix_id"))
        .withColumn("height", version_sort_key(col("FixedBuild"), BUILD_GROUPS))
        .dropna(subset=["product_id", "height"])
        .groupBy("feed_id", "product_id")
        .agg(
            expr("max(struct(height, FixedBuild, fix_id)) AS top"),
            count("*").alias("builds"),
        )
        .selectExpr(
            "feed_id",
            "product_id",
            "top.FixedBuild AS required_build",
            "builds",
            "top.fix_id",
        )
    )


def required_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum build of each product that includes all its published fixes."""
    return find_highest_builds(
        _load_fixes(spark, data_dir, f"{REMEDIATIONS}.FixedBuild")
    )


def index_files(bulletins: DataFrame) -> DataFrame:
    """Count distinct CVEs, fixes and products per feed and file name, ignoring case and surrounding spaces."""
    return (
        get_fix_records(bulletins)
        .withColumn("file_name", explode("AffectedFiles.FileName"))
        .withColumn("file_name", normalized("file_name"))
        .filter("file_name <> ''")
        .withColumn("product_id", explode_outer("ProductID"))
        .groupBy("feed_id", "file_name")
        .agg(
            count_distinct("cve").alias("cves"),
            count_distinct("fix_id").alias("fixes"),
            count_distinct("product_id").alias("products"),
        )
    )


def affected_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index vulnerability and fix counts by affected file, using the file lists that the report drops."""
    return index_files(_load_fixes(spark, data_dir, f"{REMEDIATIONS}.AffectedFiles"))


def compute_cve_lifecycles(bulletins: DataFrame) -> DataFrame:
    """Return the ``opened_on`` and ``closed_on`` dates per feed and disclosed CVE.

    ``opened_on`` is the earliest revision date. ``closed_on`` is the earliest fix date, clamped so that it never
    precedes ``opened_on``.
    """

    def earliest_date(dates_expr: str) -> Column:
        return array_min(transform(expr(dates_expr), leading_date))

    entry_dates = entries(bulletins).select(
        "feed_id",
        "CVE",
        earliest_date(f"{REVISIONS}.Date").alias("revised"),
        earliest_date(
            f"filter({REMEDIATIONS}, record -> record.Type = {REMEDIATION_FIX}).Date"
        ).alias("fixed"),
    )
    return (
        entry_dates.filter("CVE IS NOT NULL")
        .groupBy("feed_id", "CVE")
        .agg(F.min("revised").alias("opened_on"), F.min("fixed").alias("fixed"))
        .filter("opened_on IS NOT NULL")
        .selectExpr(
            "feed_id",
            "CVE AS cve",
            "opened_on",
            "if(fixed < opened_on, opened_on, fixed) AS closed_on",
        )
    )


def compute_fix_delays(bulletins: DataFrame) -> DataFrame:
    """Compute the mean and exact quantiles of the days from disclosure to fix, per feed.

    Quantiles are computed from a histogram of days, so a feed's window partition does not grow with its CVE count.
    """
    feed_window = Window.partitionBy("feed_id")
    histogram = (
        compute_cve_lifecycles(bulletins)
        .withColumn("days", datediff("closed_on", "opened_on"))
        .groupBy("feed_id", "days")
        .agg(count("*").alias("disclosed"), count("closed_on").alias("fixed"))
        .withColumns(
            {
                "within": F.sum("fixed").over(feed_window.orderBy("days")),
                "total": F.sum("fixed").over(feed_window),
            }
        )
    )
    return histogram.groupBy("feed_id").agg(
        F.sum("disclosed").alias("disclosed_cves"),
        F.sum("fixed").alias("fixed_cves"),
        expr("try_divide(sum(days * fixed), sum(fixed)) AS mean_days"),
        expr("min(days) FILTER (WHERE 100 * within >= 50 * total) AS median_days"),
        expr("min(days) FILTER (WHERE 100 * within >= 90 * total) AS p90_days"),
    )


def time_to_fix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each publisher's time from first disclosure to first fix."""
    return compute_fix_delays(load_latest_copies(spark, data_dir, _DATE_FIELDS))


def compute_backlog(bulletins: DataFrame) -> DataFrame:
    """Count the CVEs opened, closed and still open per feed and event date. The window has one row per date."""
    cumulative_window = Window.partitionBy("feed_id").orderBy("event_date")
    return (
        compute_cve_lifecycles(bulletins)
        .selectExpr(
            "feed_id",
            "stack(2, opened_on, true, closed_on, false) AS (event_date, opens)",
        )
        .filter("event_date IS NOT NULL")
        .groupBy("feed_id", "event_date")
        .agg(expr("count_if(opens) AS opened"), expr("count_if(NOT opens) AS closed"))
        .withColumn(
            "still_open", F.sum(col("opened") - col("closed")).over(cumulative_window)
        )
    )


def open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publisher's running count of vulnerabilities that are disclosed but not yet fixed."""
    return compute_backlog(load_latest_copies(spark, data_dir, _DATE_FIELDS))
