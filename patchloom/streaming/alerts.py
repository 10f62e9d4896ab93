"""Alerts for products that an update scores as critical."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from patchloom.functions.scores import CRITICAL_THRESHOLD
from patchloom.operators.ranking import top_n_per_group
from patchloom.plans.flat_tables import build_family_table
from patchloom.plans.listings import field_paths
from patchloom.schema import DEFAULT_FAMILY, FEED_MONTH_KEY, SCORES
from patchloom.sources.keyed_table import DEFAULT_PARTS, KeyedTable
from patchloom.sources.scratch import materialize, create_scratch_folder
from patchloom.sources.tables import load_latest_copies
from patchloom.streaming.runtime import AVAILABLE_NOW, TriggerConfig, run_foreach_batch
from patchloom.streaming.updates import IS_PLACEABLE, IS_WITHDRAWAL, stream_updates

ALERT_KEY = ["feed_id", "cve", "product_id"]


def get_product_names(latest_copies: DataFrame, family: str) -> DataFrame:
    """Return the lexicographically smallest name of each product in a family, per feed and month."""
    return (
        build_family_table(latest_copies, family)
        .filter("ProductTree_ProductID IS NOT NULL AND ProductTree_Value IS NOT NULL")
        .groupBy(*FEED_MONTH_KEY, col("ProductTree_ProductID").alias("product_id"))
        .agg(F.min("ProductTree_Value").alias("product_name"))
    )


def get_critical_scores(updates: DataFrame) -> DataFrame:
    """Explode updates into one row per critical score and product, excluding withdrawals."""
    passthrough_cols = [*FEED_MONTH_KEY, "cve", "update_id", "published_at"]
    return (
        updates.filter(f"{IS_PLACEABLE} AND NOT {IS_WITHDRAWAL}")
        .selectExpr(*passthrough_cols, f"inline(entry.{SCORES})")
        .filter(f"BaseScore >= {CRITICAL_THRESHOLD}")
        .selectExpr(
            *passthrough_cols,
            "BaseScore AS base_score",
            "explode(ProductID) AS product_id",
        )
    )


def get_earliest_alerts(scores: DataFrame, product_names: DataFrame) -> DataFrame:
    """Return the earliest update's highest score per feed, CVE and product in ``product_names``.

    ``scores`` is the output of :func:`get_critical_scores`.
    """
    named_scores = scores.join(product_names, [*FEED_MONTH_KEY, "product_id"])
    earliest = top_n_per_group(
        named_scores,
        ALERT_KEY,
        ["published_at", "update_id", desc("base_score")],
        1,
        "place",
    )
    return earliest.select(
        *ALERT_KEY, "update_id", "published_at", "base_score", "product_name"
    )


def _filter_alerts_to_upsert(alerts: DataFrame, table: KeyedTable) -> DataFrame:
    """Return the alerts that are new or come from an earlier update than the stored alert."""
    if not table.exists():
        return alerts
    alerts = materialize(alerts)
    existing_alerts = table.rows_like(alerts).selectExpr(
        *ALERT_KEY, "struct(published_at, update_id) AS raised"
    )
    joined = alerts.join(existing_alerts, ALERT_KEY, "left")
    return joined.filter(
        "raised IS NULL OR struct(published_at, update_id) < raised"
    ).drop("raised")


def stream_critical_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str = DEFAULT_FAMILY,
    pace: TriggerConfig = AVAILABLE_NOW,
    parts: int = DEFAULT_PARTS,
) -> DataFrame:
    """Raise one alert for each product in the family that an incoming update scores as critical.

    Products are looked up in the latest bulletins as of stream start. Duplicate and later updates leave an alert
    unchanged, while a late-arriving earlier update replaces it. A micro-batch reads only the partitions of the
    alerts table that contain its vulnerabilities. The partition count, ``parts``, is fixed on the first run.
    """
    output_dir = output_dir or create_scratch_folder(spark, "alerts")
    table = KeyedTable(
        spark,
        f"{output_dir}/alerts",
        ALERT_KEY,
        clustered_by=["feed_id", "cve"],
        parts=parts,
    )
    product_names = materialize(
        get_product_names(load_latest_copies(spark, data_dir, tree=True), family)
    )

    def process_batch(scores: DataFrame) -> None:
        table.upsert(
            _filter_alerts_to_upsert(get_earliest_alerts(scores, product_names), table)
        )

    updates = stream_updates(
        spark, data_dir, field_paths(SCORES, "ProductID", "BaseScore"), pace
    )
    run_foreach_batch(get_critical_scores(updates), process_batch, output_dir, pace)
    return table.read()
