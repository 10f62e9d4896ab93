"""Stale report notices, built from a stream-stream join of report requests and archived bulletin copies."""

from pyspark.sql import DataFrame, SparkSession

from patchloom.functions.periods import MICROS_PER_HOUR
from patchloom.jobs.requests import add_period_key
from patchloom.operators.joins import grid_join
from patchloom.schema import FEED_MONTH_KEY, REQUESTS, archive_schema
from patchloom.sources import files, tables
from patchloom.sources.scratch import create_scratch_folder
from patchloom.streaming.runtime import AVAILABLE_NOW, TriggerConfig, run_stream

NOTICE_WINDOW_HOURS = 14 * 24

_NOTICE_WINDOW_MICROS = NOTICE_WINDOW_HOURS * MICROS_PER_HOUR
# Time buckets ("slot") are as wide as the notice window, so a request only joins with the copies in two buckets.
_JOIN_KEYS = [*FEED_MONTH_KEY, "slot"]
# Any bucket can become a hot key, so all are salted. These are the salt counts for (requests, copies).
DEFAULT_GRID = (4, 2)


def _bucket_requests(requests: DataFrame) -> DataFrame:
    buckets_expr = f"sequence(unix_micros(as_of) DIV {_NOTICE_WINDOW_MICROS}, (unix_micros(as_of) + {_NOTICE_WINDOW_MICROS}) DIV {_NOTICE_WINDOW_MICROS})"
    return add_period_key(requests).selectExpr(
        "request_id", *FEED_MONTH_KEY, "as_of", f"explode({buckets_expr}) AS slot"
    )


def _bucket_copies(copies: DataFrame) -> DataFrame:
    return copies.selectExpr(
        "doc_id",
        *FEED_MONTH_KEY,
        "fetched_at",
        f"unix_micros(fetched_at) DIV {_NOTICE_WINDOW_MICROS} AS slot",
    )


def _pin_grid(spark: SparkSession, output_dir: str, grid: tuple[int, int]) -> None:
    """Persist the grid and reject a different one on restart, as new rows would miss matches in the join state."""
    if min(grid) < 1:
        raise ValueError(f"each side needs at least one share, got {grid}")
    shape = f"{grid[0]}x{grid[1]}"
    if files.pin_setting(spark, output_dir, "grid", shape) != shape:
        raise ValueError(
            f"the stream in {output_dir} was started with another grid than {grid}"
        )


def build_stale_notices(
    requests: DataFrame, copies: DataFrame, grid: tuple[int, int] = DEFAULT_GRID
) -> DataFrame:
    """Join each request to the copies of its bulletin fetched within the following 14 days."""
    return (
        grid_join(_bucket_requests(requests), _bucket_copies(copies), _JOIN_KEYS, *grid)
        .filter(
            f"unix_micros(fetched_at) - unix_micros(as_of) BETWEEN 1 AND {_NOTICE_WINDOW_MICROS}"
        )
        .select("request_id", "doc_id", *FEED_MONTH_KEY, "as_of", "fetched_at")
    )


def stream_stale_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    grid: tuple[int, int] = DEFAULT_GRID,
) -> DataFrame:
    """Emit a notice when a newer copy of a bulletin arrives soon after a user ran its report.

    This is a stream-stream join, and Spark's file sink writes each match to ``notices`` exactly once. ``grid`` sets
    the salt counts for the requests and copies of each feed and month, and each pair of salts can run in its own
    task. A row is replicated in the join state once per salt of the other side. The grid is fixed on the first run.
    """
    output_dir = output_dir or create_scratch_folder(spark, "stale-reports")
    _pin_grid(spark, output_dir, grid)
    notices = build_stale_notices(
        tables.stream_table(
            spark, data_dir, tables.REQUESTS, REQUESTS, pace.batch_bytes
        ),
        tables.stream_table(
            spark,
            data_dir,
            tables.ARCHIVE_TABLE,
            archive_schema((), tree=False),
            pace.batch_bytes,
        ),
        grid,
    )
    run_stream(
        spark,
        notices.writeStream.format("parquet").option("path", f"{output_dir}/notices"),
        output_dir,
        pace,
    )
    return spark.read.schema(notices.schema).parquet(
        files.escape_glob(f"{output_dir}/notices")
    )
