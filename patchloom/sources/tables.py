"""Readers for the input tables. Each is a Parquet file or folder named ``<table>.parquet`` in one data directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from patchloom import schema
from patchloom.sources.files import escape_glob

ARCHIVE_TABLE = "bulletins"
RESPONSES_TABLE = "bulletin_responses"
UPDATES_TABLE = "vuln_updates"
REQUESTS = "report_requests"
TYPE_CODES_TABLE = "type_codes"


def _read_table(
    spark: SparkSession, data_dir: str, table: str, table_schema: StructType
) -> DataFrame:
    return spark.read.schema(table_schema).parquet(
        f"{escape_glob(data_dir)}/{table}.parquet"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    table_schema: StructType,
    batch_bytes: int,
) -> DataFrame:
    """Read a table as a file stream, with about ``batch_bytes`` per micro-batch."""
    # The file source treats a plain path as a directory; a glob pattern can also match a single file.
    pattern = f"{escape_glob(data_dir)}/{{{table}.parquet}}"
    return (
        spark.readStream.schema(table_schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(pattern)
    )


def load_archive(
    spark: SparkSession, data_dir: str, fields: Iterable[str] = (), tree: bool = False
) -> DataFrame:
    """Load all archived bulletin copies, with the entry ``fields`` (dotted paths) and optionally the product tree."""
    return _read_table(
        spark, data_dir, ARCHIVE_TABLE, schema.archive_schema(fields, tree)
    )


def get_latest_copies(archive: DataFrame) -> DataFrame:
    """Return the latest copy per feed and month, by ``fetched_at`` with ties broken by the highest ``doc_id``.

    The latest ids come from a partial aggregation over four narrow columns. Documents are then semi-joined on
    their unique id, so a frequently fetched month does not cause skew.
    """
    latest_ids = archive.groupBy(*schema.FEED_MONTH_KEY).agg(
        expr("max(struct(fetched_at, doc_id)).doc_id AS doc_id")
    )
    return archive.join(latest_ids.select("doc_id"), "doc_id", "left_semi")


def load_latest_copies(
    spark: SparkSession, data_dir: str, fields: Iterable[str] = (), tree: bool = False
) -> DataFrame:
    """Like :func:`load_archive`, but keep only the latest copy per feed and month."""
    return get_latest_copies(load_archive(spark, data_dir, fields, tree))


def load_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw download attempts, including failures and duplicates."""
    return _read_table(spark, data_dir, RESPONSES_TABLE, schema.RESPONSES_SCHEMA)


def load_updates(
    spark: SparkSession, data_dir: str, fields: Iterable[str] = ()
) -> DataFrame:
    """Load the individual entries published between downloads, with the entry ``fields`` (dotted paths)."""
    return _read_table(spark, data_dir, UPDATES_TABLE, schema.update_schema(fields))


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the report runs requested by users."""
    return _read_table(spark, data_dir, REQUESTS, schema.REQUESTS)


def load_type_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the small, static lookup table that maps each list's ``Type`` codes to labels."""
    return _read_table(spark, data_dir, TYPE_CODES_TABLE, schema.TYPE_CODES_SCHEMA)
