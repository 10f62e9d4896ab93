"""Merge new downloads and published updates into stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from patchloom.functions.lists import length
from patchloom.operators.ranking import get_latest_rows
from patchloom.plans.flat_tables import get_last_entries
from patchloom.schema import FEED_MONTH_KEY, SCORES, SECTIONS, ALL_ENTRY_FIELDS
from patchloom.sources.keyed_table import KeyedTable
from patchloom.sources.responses import decode, newest_accepted
from patchloom.sources.scratch import create_scratch_folder
from patchloom.sources.tables import load_latest_copies, load_responses, load_updates

ENTRY_KEY = (*FEED_MONTH_KEY, "cve")
_DOCUMENT_COLUMNS = (
    *FEED_MONTH_KEY,
    "outcome",
    "doc_id",
    "fetch_id",
    "fetched_at",
    *SECTIONS,
)


def _filter_newer_than_stored(
    source_df: DataFrame, table: KeyedTable, timestamp_col: str
) -> DataFrame:
    """Keep rows whose key is new or whose ``timestamp_col`` is strictly after the key's last change (``held_at``).

    ``source_df`` must have one row per key.
    """
    stored_df = table.headings().select(
        *table.keys, col(timestamp_col).alias("held_at")
    )
    return source_df.join(stored_df, list(table.keys), "left").filter(
        f"held_at IS NULL OR {timestamp_col} > held_at"
    )


def store_documents(table: KeyedTable, current_df: DataFrame) -> None:
    """Seed the current bulletins table with full archived documents, one per feed and month."""
    table.upsert(
        current_df.selectExpr(
            "*", "'kept' AS outcome", "bigint(NULL) AS fetch_id"
        ).select(*_DOCUMENT_COLUMNS)
    )


def upsert_responses(table: KeyedTable, responses: DataFrame) -> None:
    """Upsert the latest valid download per feed and month, replacing only strictly older documents.

    Only the downloads to be inserted or updated are decoded and written.
    """
    newer_df = _filter_newer_than_stored(
        newest_accepted(responses), table, "fetched_at"
    )
    upserts_df = newer_df.selectExpr(
        "*",
        "if(held_at IS NULL, 'inserted', 'updated') AS outcome",
        "bigint(NULL) AS doc_id",
    )
    table.upsert(decode(upserts_df).select(*_DOCUMENT_COLUMNS))


def bulletin_archive_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert downloads into the current bulletins table and return the provenance of each resulting document.

    The table is seeded from the archive on the first run.
    """
    table = KeyedTable(
        spark,
        output_dir or create_scratch_folder(spark, "current-bulletins"),
        FEED_MONTH_KEY,
    )
    if not table.exists():
        store_documents(
            table, load_latest_copies(spark, data_dir, ALL_ENTRY_FIELDS, tree=True)
        )
    upsert_responses(table, load_responses(spark, data_dir))
    return (
        table.read().withColumn("entries", length("vulnerability.CVE")).drop(*SECTIONS)
    )


def store_entries(table: KeyedTable, current_df: DataFrame) -> None:
    """Seed the entries table from the current bulletins, keeping the last entry when a bulletin repeats a CVE."""
    columns = [
        "entry.CVE AS cve",
        "fetched_at AS version_at",
        "bigint(NULL) AS update_id",
        "false AS withdrawn",
    ]
    table.upsert(
        get_last_entries(current_df).selectExpr(*FEED_MONTH_KEY, *columns, "entry")
    )


def apply_updates(table: KeyedTable, updates: DataFrame) -> None:
    """Apply each entry's latest update if it was published after the stored version.

    The table keeps a tombstone for each withdrawn entry, so an older, late-arriving update cannot reinsert it.
    """
    latest_df = get_latest_rows(
        updates.dropna(subset=["cve", "published_at"]),
        ENTRY_KEY,
        ["published_at", "update_id"],
    )
    changes_df = latest_df.selectExpr(
        *ENTRY_KEY,
        "published_at AS version_at",
        "update_id",
        "change_type = 'withdraw' AS withdrawn",
        "entry",
    )
    table.upsert(
        _filter_newer_than_stored(changes_df, table, "version_at").drop("held_at"),
        delete_where="withdrawn",
    )


def vulnerability_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply published updates and withdrawals to the entries table and return the active entries.

    The table is seeded from the current bulletins on the first run.
    """
    table = KeyedTable(
        spark, output_dir or create_scratch_folder(spark, "current-entries"), ENTRY_KEY
    )
    if not table.exists():
        store_entries(table, load_latest_copies(spark, data_dir, ALL_ENTRY_FIELDS))
    apply_updates(table, load_updates(spark, data_dir, ALL_ENTRY_FIELDS))
    summary_columns = [
        "entry.Title.Value AS title",
        f"array_max(entry.{SCORES}.BaseScore) AS max_base_score",
    ]
    return table.read().selectExpr(
        *ENTRY_KEY, "version_at", "update_id", *summary_columns
    )
