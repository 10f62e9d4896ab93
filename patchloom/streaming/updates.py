"""Running aggregates over the update stream.

Each is a streaming aggregation in Spark's state store, with a map-side combine before any shuffle. A micro-batch
writes only the groups it changed. There is no watermark, because updates must be counted however late they arrive.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, unix_micros

from patchloom.functions.periods import MICROS_PER_HOUR, utc_date
from patchloom.functions.scores import CRITICAL_THRESHOLD
from patchloom.schema import SCORES, update_schema
from patchloom.sources.keyed_table import KeyedTable
from patchloom.sources.scratch import create_scratch_folder
from patchloom.sources.tables import UPDATES_TABLE, stream_table
from patchloom.streaming.runtime import AVAILABLE_NOW, TriggerConfig, run_foreach_batch

LATE_AFTER_HOURS = 24

IS_WITHDRAWAL = "change_type = 'withdraw'"
IS_PLACEABLE = "cve IS NOT NULL AND published_at IS NOT NULL"
SCORE_FIELD = f"{SCORES}.BaseScore"
TOP_SCORE = f"array_max(entry.{SCORE_FIELD})"


def stream_updates(
    spark: SparkSession, data_dir: str, fields: Iterable[str], pace: TriggerConfig
) -> DataFrame:
    """Read the update stream with the entry ``fields`` (dotted paths), without deduplicating."""
    return stream_table(
        spark, data_dir, UPDATES_TABLE, update_schema(fields), pace.batch_bytes
    )


def _upsert_aggregate(
    aggregate_df: DataFrame,
    keys: Sequence[str],
    table_name: str,
    output_dir: str | None,
    pace: TriggerConfig,
) -> DataFrame:
    """Upsert a streaming aggregate into a table, and return the table once the stream stops."""
    spark = aggregate_df.sparkSession
    output_dir = output_dir or create_scratch_folder(spark, table_name)
    table = KeyedTable(spark, f"{output_dir}/{table_name}", keys)
    run_foreach_batch(aggregate_df, table.upsert, output_dir, pace)
    return table.read()


def aggregate_vulnerability_states(updates: DataFrame) -> DataFrame:
    """Return the latest state and the distinct update count per feed and CVE."""
    state_expr = f"""
        struct(
            published_at, update_id, doc_key, {IS_WITHDRAWAL} AS withdrawn,
            entry.Title.Value AS title, {TOP_SCORE} AS max_base_score
        ) AS state
    """
    state_fields = (
        "update_id",
        "published_at",
        "doc_key",
        "withdrawn",
        "title",
        "max_base_score",
    )
    return (
        updates.filter(IS_PLACEABLE)
        .selectExpr("update_id", "feed_id", "cve", state_expr)
        .dropDuplicates(["update_id"])
        .groupBy("feed_id", "cve")
        .agg(F.max("state").alias("state"), count("*").alias("updates"))
        .select(
            "feed_id", "cve", *(f"state.{name}" for name in state_fields), "updates"
        )
    )


def stream_vulnerability_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the latest known state of every vulnerability, handling late and duplicate updates."""
    states = aggregate_vulnerability_states(
        stream_updates(spark, data_dir, ("Title", SCORE_FIELD), pace)
    )
    return _upsert_aggregate(states, ["feed_id", "cve"], "states", output_dir, pace)


def aggregate_daily_counts(updates: DataFrame) -> DataFrame:
    """Count distinct updates per feed and UTC publication date: total, withdrawals, critical and late."""
    delay_micros = unix_micros("received_at") - unix_micros("published_at")
    flag_cols = {
        "withdrawals": expr(IS_WITHDRAWAL),
        "critical_updates": expr(TOP_SCORE) >= CRITICAL_THRESHOLD,
        "late_updates": delay_micros > LATE_AFTER_HOURS * MICROS_PER_HOUR,
    }
    return (
        updates.filter("published_at IS NOT NULL")
        .withColumns({"published_on": utc_date("published_at"), **flag_cols})
        .select("update_id", "feed_id", "published_on", *flag_cols)
        .dropDuplicates(["update_id"])
        .groupBy("feed_id", "published_on")
        .agg(
            count("*").alias("updates"),
            *(count_if(flag).alias(flag) for flag in flag_cols),
        )
    )


def stream_daily_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain update counts per feed and publication date, correcting them when late updates arrive."""
    counts = aggregate_daily_counts(
        stream_updates(spark, data_dir, (SCORE_FIELD,), pace)
    )
    return _upsert_aggregate(
        counts, ["feed_id", "published_on"], "daily_counts", output_dir, pace
    )
