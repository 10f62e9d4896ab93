"""Spark session configuration tuned for bulletin workloads."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Bulletins compress about 10x and their report is about 20x the compressed size, so input splits are kept small.
# A single row can be megabytes in size, so the Parquet reader's batch size is far below the default.
RECOMMENDED_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def apply_default_settings(spark: SparkSession, settings: dict[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def temporary_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply settings as in :func:`apply_default_settings`, and unset the applied ones on exit."""
    applied_keys = apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def get_session(app_name: str) -> SparkSession:
    """Get or create a session (local unless configured otherwise), using the recommended settings as defaults."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    apply_default_settings(spark, RECOMMENDED_SETTINGS)
    return spark
