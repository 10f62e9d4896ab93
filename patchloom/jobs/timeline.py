"""Merge bulletin snapshots and incremental updates into a vulnerability history, and reconcile the two sources.

A bulletin is a full snapshot of a feed's month, so it implicitly deletes any CVE it does not list. To avoid comparing
each bulletin with every CVE its month ever had, a listing or update is only carried forward to the next bulletin. All
temporal lookups run on evenly sized range partitions, so they tolerate skew by month or CVE.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    col,
    expr,
    lit,
    size,
    sort_array,
    struct,
    unix_micros,
    when,
)

from patchloom.functions.lists import SEPARATOR, fill_missing_lists
from patchloom.operators.ordered import as_of_join, with_previous
from patchloom.plans.flat_tables import get_last_entries
from patchloom.plans.listings import FIX_FIELDS
from patchloom.schema import FEED_MONTH_KEY, REMEDIATION_FIX, REMEDIATIONS, SCORES
from patchloom.sources.files import escape_glob
from patchloom.sources.scratch import materialize, create_scratch_folder, create_table
from patchloom.sources.tables import load_archive, load_updates

STATE_FIELDS = ("CVE", "Title.Value", f"{SCORES}.BaseScore", *FIX_FIELDS)
_ENTRY_KEY = [*FEED_MONTH_KEY, "cve"]
_HISTORY_TABLE = "vulnerability_history"


def _entry_state() -> Column:
    """Return a struct of the tracked ``entry`` fields. It is non-null even for a null entry, as null means absent."""
    fix_ids = expr(
        f"filter(entry.{REMEDIATIONS}, record -> record.Type = {REMEDIATION_FIX}).Description.Value"
    )
    return struct(
        col("entry.Title.Value").alias("title"),
        array_max(f"entry.{SCORES}.BaseScore").alias("max_base_score"),
        sort_array(array_distinct(array_compact(fill_missing_lists(fix_ids)))).alias(
            "fixes"
        ),
    )


def _extract_entry_states(archive: DataFrame) -> DataFrame:
    entries = get_last_entries(archive.select("doc_id", "vulnerability"))
    return entries.select(
        "doc_id", col("entry.CVE").alias("cve"), _entry_state().alias("state")
    )


def _add_next_version(versions: DataFrame) -> DataFrame:
    """Add the ``next`` version of the same feed and month, ordered by ``fetched_at`` and then ``doc_id``."""
    lead_exprs = [
        "-unix_micros(fetched_at) AS by_time",
        "~doc_id AS by_id",
        "struct(fetched_at, doc_id) AS own",
    ]
    with_next = with_previous(
        versions.selectExpr("*", *lead_exprs),
        FEED_MONTH_KEY,
        ["by_time", "by_id"],
        "own",
        "next",
    )
    return with_next.select(*versions.columns, "next")


def _build_update_events(updates: DataFrame, versions: DataFrame) -> DataFrame:
    """Return valid updates with their ``state`` and, as ``next``, the first version fetched at or after publication."""
    valid_updates = updates.dropna(subset=["cve", "published_at"]).select(
        *_ENTRY_KEY,
        "update_id",
        "published_at",
        when(col("change_type") != "withdraw", _entry_state()).alias("state"),
        (-unix_micros("published_at")).alias("backwards"),
    )
    next_versions = versions.selectExpr(
        *FEED_MONTH_KEY,
        "-unix_micros(fetched_at) AS by_time",
        "~doc_id AS by_id",
        "struct(*) next",
    )
    return as_of_join(
        valid_updates, next_versions, FEED_MONTH_KEY, "backwards", ["by_time", "by_id"]
    )


def _build_events(archive: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the highest-precedence event for each CVE and timestamp ``at``, with its resulting ``state``.

    Every event also emits a tombstone at the next bulletin, which that bulletin overrides if it lists the CVE.
    """
    versions = materialize(
        archive.groupBy(*FEED_MONTH_KEY, "fetched_at").agg(
            F.max("doc_id").alias("doc_id")
        )
    )
    snapshot_events = (
        _add_next_version(versions)
        .join(_extract_entry_states(archive), "doc_id")
        .withColumnRenamed("fetched_at", "at")
    )
    update_events = _build_update_events(updates, versions).filter(
        "next.fetched_at IS DISTINCT FROM published_at"
    )
    events = snapshot_events.unionByName(
        update_events.withColumnRenamed("published_at", "at"), allowMissingColumns=True
    )
    event_and_tombstone = "stack(2, at, doc_id, update_id, state, next.fetched_at, NULL, NULL, NULL) AS (at, doc_id, update_id, state)"
    grouped = (
        events.selectExpr(*_ENTRY_KEY, event_and_tombstone)
        .filter("at IS NOT NULL")
        .groupBy(*_ENTRY_KEY, "at")
    )
    return grouped.agg(expr("max(struct(doc_id, update_id, state)) AS winner")).select(
        *_ENTRY_KEY, "at", "winner.*"
    )


def build_state_history(archive: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of ``title``, ``max_base_score`` and ``fixes`` per feed, month and CVE.

    Each row is valid from ``valid_from`` until ``valid_to`` (exclusive, null while current) and references the bulletin
    or update that opened it. For simultaneous events, bulletins take precedence over updates, then the highest id wins.
    If a bulletin repeats a CVE, its last entry is used. Updates without a CVE or a publication time are ignored.
    """
    fixes = when(size("state.fixes") > 0, array_join("state.fixes", SEPARATOR))
    events = _build_events(archive, updates).withColumn(
        "state", col("state").withField("fixes", fixes)
    )
    # Wrap the state in a struct so that a null state is carried like any other value.
    lagged = with_previous(
        events.withColumn("now", struct("state")), _ENTRY_KEY, ["at"], "now", "before"
    )
    changes = lagged.filter("state IS DISTINCT FROM before.state").drop("now", "before")
    keyed_changes = materialize(changes.withColumn("backwards", -unix_micros("at")))
    periods = with_previous(
        keyed_changes, _ENTRY_KEY, ["backwards"], "at", "valid_to"
    ).filter("state IS NOT NULL")
    return periods.selectExpr(
        *_ENTRY_KEY, "at AS valid_from", "valid_to", "doc_id", "update_id", "state.*"
    )


def vulnerability_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the history of each CVE's score and fixes per feed, combining snapshots and updates.

    The output folder must not already contain a history table.
    """
    periods = build_state_history(
        load_archive(spark, data_dir, STATE_FIELDS),
        load_updates(spark, data_dir, STATE_FIELDS),
    )
    return create_table(
        periods,
        f"{output_dir or create_scratch_folder(spark, 'history')}/{_HISTORY_TABLE}",
    )


def vulnerabilities_as_of(
    spark: SparkSession, data_dir: str, moment: datetime | None = None
) -> DataFrame:
    """Return the states valid at ``moment`` from the vulnerability history stored under ``data_dir``.

    ``moment`` defaults to the current time. A naive datetime is interpreted as UTC.
    """
    moment = moment or datetime.now(UTC)
    as_of = lit(moment if moment.tzinfo else moment.replace(tzinfo=UTC))
    started = spark.read.parquet(f"{escape_glob(data_dir)}/{_HISTORY_TABLE}").filter(
        col("valid_from") <= as_of
    )
    return started.filter(col("valid_to").isNull() | (col("valid_to") > as_of))


def reconcile_updates(archive: DataFrame, updates: DataFrame) -> DataFrame:
    """For each version after a month's first, return the CVEs that changed or were updated since the previous version.

    The ``verdict`` is ``unannounced`` for a change without an update. Otherwise the latest update is ``confirmed``
    if the version matches its state, ``not_applied`` if the version keeps the previous state, or else ``conflicting``.
    """
    versions = archive.select(*FEED_MONTH_KEY, "fetched_at", "doc_id")
    with_next = materialize(_add_next_version(versions))
    new_and_old_expr = (
        "stack(2, doc_id, state, NULL, next.doc_id, NULL, state) AS (doc_id, new, old)"
    )
    snapshot_states = with_next.join(
        _extract_entry_states(archive), "doc_id"
    ).selectExpr("cve", new_and_old_expr)
    update_events = _build_update_events(updates, versions).selectExpr(
        "next.doc_id", "cve", "struct(published_at, update_id, state) AS latest"
    )
    verdict_expr = """
        CASE
            WHEN latest IS NULL THEN 'unannounced'
            WHEN new <=> latest.state THEN 'confirmed'
            WHEN new <=> old THEN 'not_applied'
            ELSE 'conflicting'
        END AS verdict
    """
    return (
        snapshot_states.unionByName(update_events, allowMissingColumns=True)
        .groupBy("doc_id", "cve")
        .agg(*(F.max(name).alias(name) for name in ("new", "old", "latest")))
        .filter("latest IS NOT NULL OR new IS DISTINCT FROM old")
        .join(with_next.select("next.doc_id", *FEED_MONTH_KEY), "doc_id")
        .selectExpr("doc_id", "cve", *FEED_MONTH_KEY, "latest.update_id", verdict_expr)
    )


def update_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each feed's updates against its next snapshot to show what consuming only the updates would miss."""
    return reconcile_updates(
        load_archive(spark, data_dir, STATE_FIELDS),
        load_updates(spark, data_dir, STATE_FIELDS),
    )
