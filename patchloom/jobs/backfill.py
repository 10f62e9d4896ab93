"""Resumable backfill of the report over the full archive."""

import logging
from hashlib import sha256
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from patchloom.functions.periods import calendar_order
from patchloom.plans.flat_tables import load_documents
from patchloom.plans.report import (
    REPORT_FIELDS,
    STANDARD_RULES,
    ReportSettings,
    build_report,
)
from patchloom.session import temporary_settings
from patchloom.sources import files
from patchloom.sources.month_folders import (
    EXACT_CSV,
    PARQUET,
    UNSORTED_WRITES,
    by_month,
    months_of,
    read_months,
    replace_months,
)
from patchloom.sources.scratch import create_scratch_folder, short_lived

logger = logging.getLogger(__name__)

MONTHS_PER_BATCH = 12
_PROGRESS_FOLDER = "_progress"


def _write_marker(spark: SparkSession, output_dir: str, kind: str, value: str) -> None:
    files.touch(
        spark, f"{output_dir}/{_PROGRESS_FOLDER}/{kind}={quote(value, safe='')}"
    )


def _read_markers(spark: SparkSession, output_dir: str, kind: str) -> set[str]:
    markers = (
        name.partition("=")
        for name in files.list_folder(spark, f"{output_dir}/{_PROGRESS_FOLDER}")
    )
    return {unquote(value) for marker_kind, _, value in markers if marker_kind == kind}


def get_completed_months(spark: SparkSession, output_dir: str) -> set[str]:
    """Return the months whose CSV output is marked complete."""
    return _read_markers(spark, output_dir, "complete")


def _pin_settings(
    spark: SparkSession, output_dir: str, settings: ReportSettings
) -> None:
    """Record the settings and raise if a previous run used different ones, which would make months inconsistent."""
    fingerprint = sha256(repr(settings).encode()).hexdigest()
    if _read_markers(spark, output_dir, "settings") - {fingerprint}:
        raise ValueError(
            f"the backfill in {output_dir} was started with other settings than {settings}"
        )
    _write_marker(spark, output_dir, "settings", fingerprint)


def _stage_pending_months(
    bulletins: DataFrame, completed_months: set[str]
) -> tuple[list[str], DataFrame]:
    """Stage pending bulletins in a scratch folder and return their months, oldest first, and the staged DataFrame.

    Staging is partitioned by month, so each batch reads only its own months. Repartitioning while the bulletins are
    still compact also balances the tasks and limits each month to a few large files.
    """
    staging_dir = create_scratch_folder(bulletins.sparkSession, "backfill-input")

    def stage(df: DataFrame) -> None:
        replace_months(df, staging_dir, PARQUET, ())

    if completed_months:
        # Parquet can prune row groups with a long IN list, but not with a long NOT IN list.
        months = list(set(months_of(bulletins)) - completed_months)
        stage(by_month(bulletins.filter(col("doc_key").isin(months))))
    else:
        months = months_of(by_month(bulletins), during=stage)
    return sorted(months, key=calendar_order), read_months(
        bulletins.sparkSession, staging_dir, PARQUET, bulletins.schema
    )


def backfill(
    bulletins: DataFrame,
    output_dir: str,
    settings: ReportSettings = STANDARD_RULES,
    months_per_step: int = MONTHS_PER_BATCH,
) -> DataFrame:
    """Write the report for every pending month, oldest first, and return all stored rows.

    A month is marked complete only after its files are written, and unmarked months are overwritten, so an
    interruption never loses or duplicates rows. Pending bulletins are read from the archive once, regardless of the
    number of batches. A lower ``months_per_step`` loses less work on interruption; a higher one improves parallelism.
    """
    spark = bulletins.sparkSession
    _pin_settings(spark, output_dir, settings)
    with short_lived():
        pending_months, staged_df = _stage_pending_months(
            bulletins, get_completed_months(spark, output_dir)
        )
        report_df = build_report(staged_df, settings)
        for start in range(0, len(pending_months), months_per_step):
            months = pending_months[start : start + months_per_step]
            # The staged bulletins are already grouped by month, so skip re-sorting the much larger report.
            with temporary_settings(spark, UNSORTED_WRITES):
                replace_months(
                    report_df.filter(col("doc_key").isin(months)),
                    output_dir,
                    EXACT_CSV,
                    months,
                )
            for month in months:
                _write_marker(spark, output_dir, "complete", month)
            logger.info("completed %s", ", ".join(months))
    files.touch(spark, f"{output_dir}/_SUCCESS")
    return read_months(spark, output_dir, EXACT_CSV, report_df.schema)


def report_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ReportSettings = STANDARD_RULES,
    months_per_step: int = MONTHS_PER_BATCH,
) -> DataFrame:
    """Backfill the CSV report by month for all archived versions. Rerun with the same ``output_dir`` to resume."""
    bulletins = load_documents(spark, data_dir, REPORT_FIELDS, tree=True)
    return backfill(
        bulletins,
        output_dir or create_scratch_folder(spark, "backfill"),
        settings,
        months_per_step,
    )
