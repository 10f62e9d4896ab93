"""Order-dependent patterns in the update stream, which late data can change retroactively.

Each job maintains a compact history table alongside its result. A micro-batch upserts into the history, reads back
the partitions that contain the affected vulnerabilities, and writes only the result rows that change. Set the
partition count, ``parts``, well above the number of vulnerabilities per batch; it is fixed on the first run.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    lag,
    struct,
    unix_micros,
)

from patchloom.functions.periods import MICROS_PER_HOUR
from patchloom.functions.scores import CRITICAL_THRESHOLD
from patchloom.operators.ordered import with_previous
from patchloom.sources.keyed_table import DEFAULT_PARTS, KeyedTable
from patchloom.sources.scratch import materialize, create_scratch_folder
from patchloom.streaming.runtime import AVAILABLE_NOW, TriggerConfig, run_foreach_batch
from patchloom.streaming.updates import (
    IS_PLACEABLE,
    IS_WITHDRAWAL,
    SCORE_FIELD,
    TOP_SCORE,
    stream_updates,
)

BURST_GAP_HOURS = 6

_BURST_GAP_MICROS = BURST_GAP_HOURS * MICROS_PER_HOUR
_VULNERABILITY_KEY = ["feed_id", "cve"]
_BURST_KEY = ["cve", "started_at"]


def get_scored_updates(updates: DataFrame) -> DataFrame:
    """Return the updates that score a vulnerability, keeping only the key, ordering and score columns."""
    scored_updates = updates.filter(
        f"{IS_PLACEABLE} AND NOT {IS_WITHDRAWAL} AND {TOP_SCORE} IS NOT NULL"
    )
    return scored_updates.selectExpr(
        "update_id", *_VULNERABILITY_KEY, "published_at", f"{TOP_SCORE} AS score"
    )


def get_changed_transitions(history: DataFrame, new_updates: DataFrame) -> DataFrame:
    """Return the old and new score for each pair of consecutive updates where either is in ``new_updates``."""
    flagged_history = history.join(
        new_updates.selectExpr("update_id", "true AS arrived"), "update_id", "left"
    )
    lag_input = flagged_history.withColumn(
        "own", struct("update_id", "score", "arrived")
    )
    return (
        with_previous(
            lag_input,
            _VULNERABILITY_KEY,
            ["published_at", "update_id"],
            "own",
            "before",
        )
        .filter("before IS NOT NULL AND (arrived OR before.arrived)")
        .selectExpr(
            "update_id",
            *_VULNERABILITY_KEY,
            "before.update_id AS previous_update_id",
            "before.score AS old_score",
            "score AS new_score",
            f"before.score < {CRITICAL_THRESHOLD} AND score >= {CRITICAL_THRESHOLD} AS became_critical",
        )
    )


def stream_score_escalations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    parts: int = DEFAULT_PARTS,
) -> DataFrame:
    """Detect updates that raise a vulnerability's score above its previous one.

    When a late update falls between two others, the following escalation is updated or deleted.
    """
    output_dir = output_dir or create_scratch_folder(spark, "escalations")
    history_table = KeyedTable(
        spark,
        f"{output_dir}/scores",
        ["update_id"],
        clustered_by=_VULNERABILITY_KEY,
        parts=parts,
    )
    escalations_table = KeyedTable(spark, f"{output_dir}/escalations", ["update_id"])

    def process_batch(batch: DataFrame) -> None:
        new_updates = history_table.upsert(batch.distinct())
        escalations_table.upsert(
            get_changed_transitions(history_table.rows_like(new_updates), new_updates),
            delete_where="new_score <= old_score",
        )

    run_foreach_batch(
        get_scored_updates(stream_updates(spark, data_dir, (SCORE_FIELD,), pace)),
        process_batch,
        output_dir,
        pace,
    )
    return escalations_table.read()


def aggregate_activity_buckets(updates: DataFrame) -> DataFrame:
    """Compute the distinct update count and the first and last publication times per CVE, feed and time bucket.

    A bucket is no wider than the inactivity gap that ends a burst, so all its updates belong to one burst.
    """
    bucket_expr = f"unix_micros(published_at) - pmod(unix_micros(published_at), {_BURST_GAP_MICROS}) AS slot"
    return (
        updates.filter(IS_PLACEABLE)
        .selectExpr("update_id", "cve", "feed_id", "published_at", bucket_expr)
        .dropDuplicates(["update_id"])
        .groupBy("cve", "slot", "feed_id")
        .agg(
            count("*").alias("updates"),
            F.min("published_at").alias("first"),
            F.max("published_at").alias("last"),
        )
    )


def sessionize_bursts(buckets: DataFrame) -> DataFrame:
    """Sessionize the output of :func:`aggregate_activity_buckets` into bursts.

    The window holds at most four rows per day, regardless of how many updates a CVE has.
    """
    cve_window = Window.partitionBy("cve").orderBy("slot")
    gap_micros = unix_micros("first") - unix_micros(lag("last").over(cve_window))
    burst_ids = (
        buckets.groupBy("cve", "slot")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("breaks", gap_micros > _BURST_GAP_MICROS)
        .select("cve", "slot", count_if("breaks").over(cve_window).alias("burst"))
    )
    return (
        buckets.join(burst_ids.hint("merge"), ["cve", "slot"])
        .groupBy("cve", "burst")
        .agg(
            F.min("first").alias("started_at"),
            F.max("last").alias("ended_at"),
            F.sum("updates").alias("updates"),
            count_distinct("feed_id").alias("feeds"),
        )
        .drop("burst")
    )


def diff_bursts(bursts: DataFrame, stored_bursts: DataFrame) -> DataFrame:
    """Return new and changed ``bursts``, plus tombstones with null metrics for stored bursts that no longer exist."""
    metrics_expr = "struct(ended_at, updates, feeds)"
    joined = bursts.join(
        stored_bursts.selectExpr(*_BURST_KEY, f"{metrics_expr} AS earlier"),
        _BURST_KEY,
        "full",
    )
    return joined.filter(f"earlier IS DISTINCT FROM {metrics_expr}").drop("earlier")


def stream_update_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    parts: int = DEFAULT_PARTS,
) -> DataFrame:
    """Detect bursts of updates to a vulnerability across all publishers. A gap of over six hours ends a burst.

    A late update may extend a burst or merge two bursts.
    """
    output_dir = output_dir or create_scratch_folder(spark, "bursts")
    buckets_table = KeyedTable(
        spark,
        f"{output_dir}/slots",
        ["cve", "slot", "feed_id"],
        clustered_by=["cve"],
        parts=parts,
    )
    bursts_table = KeyedTable(
        spark, f"{output_dir}/bursts", _BURST_KEY, clustered_by=["cve"], parts=parts
    )

    def process_batch(changed_buckets: DataFrame) -> None:
        upserted_buckets = buckets_table.upsert(changed_buckets)
        recomputed_bursts = sessionize_bursts(
            materialize(buckets_table.rows_like(upserted_buckets))
        )
        changed_bursts = (
            diff_bursts(recomputed_bursts, bursts_table.rows_like(upserted_buckets))
            if bursts_table.exists()
            else recomputed_bursts
        )
        bursts_table.upsert(changed_bursts, delete_where="updates IS NULL")

    run_foreach_batch(
        aggregate_activity_buckets(stream_updates(spark, data_dir, (), pace)),
        process_batch,
        output_dir,
        pace,
    )
    return bursts_table.read()
