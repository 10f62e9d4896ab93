"""Vulnerability counts by family, product, month and publisher."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_max,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    expr,
    lag,
    lead,
    sort_array,
    trim,
    upper,
)

from patchloom.functions.periods import month_start
from patchloom.functions.scores import CRITICAL_THRESHOLD, SEVERITIES, severity
from patchloom.functions.text import normalized
from patchloom.functions.tree import lookup_product_name
from patchloom.operators.ranking import top_n_per_group
from patchloom.plans.flat_tables import entries
from patchloom.plans.listings import (
    AFFECTED_FIELDS,
    get_affected_families,
    get_affected_products,
    field_paths,
    explode_product_listings,
)
from patchloom.schema import SCORES, THREAT_IMPACT, THREATS
from patchloom.sources.scratch import materialize
from patchloom.sources.tables import load_archive, load_latest_copies

# Impact types that are pivoted into separate columns.
IMPACTS = (
    "code execution",
    "privilege escalation",
    "data exposure",
    "service denial",
    "spoofing",
    "protection bypass",
    "tampering",
)

_IMPACT_FIELDS = (
    "CVE",
    *field_paths(THREATS, "ProductID", "Type", "Description.Value"),
)


def roll_up_by_severity(bulletins: DataFrame) -> DataFrame:
    """Count distinct CVEs by severity per family and month, per family, and overall.

    A CVE's severity depends on its highest score within the group, so it is recomputed at each grain.
    """
    grouping_sets = [["family", "doc_key", "cve"], ["family", "cve"], ["cve"]]
    grain_expr = "CASE WHEN grouping(family) = 1 THEN 'total' WHEN grouping(doc_key) = 1 THEN 'family' ELSE 'month' END"
    return (
        get_affected_families(bulletins)
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            expr(grain_expr).alias("grain"),
            severity(F.max("base_score")).alias("severity"),
        )
        .fillna("ALL", ["family", "doc_key"])
        .groupBy("grain", "family", "doc_key")
        .agg(
            F.count("*").alias("cves"),
            *(expr(f"count_if(severity = '{name}') AS {name}") for name in SEVERITIES),
        )
    )


def family_severity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current vulnerabilities by severity for each family and month, with family totals and a grand total."""
    return roll_up_by_severity(
        load_latest_copies(spark, data_dir, AFFECTED_FIELDS, tree=True)
    )


def rank_top_products(bulletins: DataFrame, count: int) -> DataFrame:
    """Return each month's top ``count`` products, ranked by critical CVEs and then by total CVEs.

    Product names are looked up after ranking, for the top products only.
    """
    product_counts = (
        get_affected_products(bulletins)
        .groupBy("doc_id", "feed_id", "doc_key", "product_id", "cve")
        .agg(F.max("base_score").alias("base_score"))
        .groupBy("doc_id", "feed_id", "doc_key", "product_id")
        .agg(
            expr(f"count_if(base_score >= {CRITICAL_THRESHOLD}) AS critical_cves"),
            F.count("*").alias("cves"),
        )
    )
    order_by = [desc("critical_cves"), desc("cves"), "feed_id", "product_id"]
    # Materialize so the planner sees how small this side is and avoids shuffling the product trees for the join.
    top_products = materialize(
        top_n_per_group(product_counts, ["doc_key"], order_by, count, "place")
    )
    with_trees = top_products.join(bulletins.select("doc_id", "producttree"), "doc_id")
    product_name = lookup_product_name(col("product_id")).alias("product_name")
    return with_trees.select(
        "doc_key",
        "place",
        "feed_id",
        "product_id",
        product_name,
        "critical_cves",
        "cves",
    )


def top_products_by_month(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the products with the most critical vulnerabilities in each month, across all feeds."""
    return rank_top_products(
        load_latest_copies(spark, data_dir, AFFECTED_FIELDS, tree=True), count
    )


def count_impacts_per_product(bulletins: DataFrame) -> DataFrame:
    """Count distinct CVEs per feed and product, by impact type and in total."""
    impact = normalized("description")
    impact_flags = {name.replace(" ", "_"): impact == name for name in IMPACTS}
    impact_flags["other_impact"] = ~impact.isin(*IMPACTS).eqNullSafe(True)
    return (
        explode_product_listings(bulletins, _IMPACT_FIELDS)
        .filter(f"type = {THREAT_IMPACT}")
        .groupBy("feed_id", "product_id", "cve")
        .agg(*(bool_or(flag).alias(column) for column, flag in impact_flags.items()))
        .groupBy("feed_id", "product_id")
        .agg(
            *(count_if(column).alias(column) for column in impact_flags),
            F.count("*").alias("cves"),
        )
    )


def impact_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current vulnerabilities per product, pivoted by impact type."""
    return count_impacts_per_product(
        load_latest_copies(spark, data_dir, _IMPACT_FIELDS)
    )


def compute_monthly_trend(bulletins: DataFrame) -> DataFrame:
    """Count each product's CVEs per month from its first month to its last, filling gaps with zeros.

    Counts are aggregated first, so each window partition has at most one row per month.
    """
    product_key = ["feed_id", "product_id"]
    product_window = Window.partitionBy(*product_key).orderBy("month_start")
    monthly_counts = (
        get_affected_products(
            bulletins.withColumn("month_start", month_start("doc_key"))
        )
        .groupBy(*product_key, "cve")
        .agg(sort_array(collect_set("month_start")).alias("months"))
        .selectExpr(*product_key, "posexplode(months) AS (returns, month_start)")
        .groupBy(*product_key, "month_start")
        .agg(F.count("*").alias("cves"), expr("count_if(returns = 0) AS new_cves"))
    )
    gap_end = coalesce(
        add_months(lead("month_start").over(product_window), -1), "month_start"
    )
    gap_filled = (
        monthly_counts.withColumn("gap_end", gap_end)
        .selectExpr(
            "*",
            "posexplode(sequence(month_start, gap_end, INTERVAL 1 MONTH)) AS (gap, month)",
        )
        .selectExpr(
            *product_key,
            "month AS month_start",
            "if(gap = 0, cves, 0) AS cves",
            "if(gap = 0, new_cves, 0) AS new",
        )
    )
    return gap_filled.withColumns(
        {
            "cves_change": col("cves") - lag("cves").over(product_window),
            "mean_3m": avg("cves").over(product_window.rowsBetween(-2, 0)),
            "cves_to_date": F.sum("new").over(product_window),
        }
    ).drop("new")


def product_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly CVE counts per product, with the monthly change, three-month moving average and running total."""
    return compute_monthly_trend(load_latest_copies(spark, data_dir, AFFECTED_FIELDS))


def find_cross_feed_cves(archive: DataFrame) -> DataFrame:
    """Return the CVEs listed by multiple feeds, with the range of the feeds' latest scores.

    CVE IDs are trimmed and compared case-insensitively.
    """
    return (
        entries(archive)
        .withColumns(
            {"CVE": upper(trim("CVE")), "score": array_max(f"{SCORES}.BaseScore")}
        )
        .filter("CVE <> ''")
        .groupBy(col("CVE").alias("cve"), "feed_id")
        .agg(
            F.min("fetched_at").alias("seen"),
            expr("max(struct(fetched_at, doc_id, score)).score AS score"),
        )
        .groupBy("cve")
        .agg(
            F.count("*").alias("feeds"),
            F.min("seen").alias("first_seen"),
            expr("min(struct(seen, feed_id)).feed_id AS first_feed_id"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
        )
        .filter("feeds > 1")
    )


def cve_across_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vulnerabilities listed by multiple publishers, with the feed each was first seen in and the score range."""
    return find_cross_feed_cves(
        load_archive(spark, data_dir, ("CVE", f"{SCORES}.BaseScore"))
    )
