"""Helpers for running streaming queries that can be stopped at any time and resumed from their checkpoint."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from patchloom.session import apply_default_settings
from patchloom.sources.scratch import short_lived

# These jobs accept arbitrarily late data, so their state is never evicted and must live on disk, not on the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Serialize query startup so that one stream cannot unset the session config while another is starting.
_stream_start_lock = Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a file stream.

    Attributes:
        batch_bytes: Approximate input size of one micro-batch. A batch always has at least one file.
        interval: Processing-time trigger interval, such as ``"1 minute"``. If unset, the stream processes
            all available files and stops.
    """

    batch_bytes: int = 64 * 2**30
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


@contextmanager
def _state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query keeps the configs it was started with."""
    applied_keys = apply_default_settings(spark, _STATE_STORE_DEFAULTS)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    trigger_config: TriggerConfig,
) -> None:
    """Run a streaming query until it terminates, checkpointing its progress and state under ``output_dir``."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    with _stream_start_lock, _state_store_settings(spark):
        query = (
            writer.option("checkpointLocation", f"{output_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], object],
    output_dir: str,
    trigger_config: TriggerConfig,
) -> None:
    """Call ``process_batch`` with the new or updated rows of each micro-batch.

    An interrupted batch is replayed on restart, so ``process_batch`` must be idempotent.
    """

    def handle_batch(batch: DataFrame, _batch_id: int) -> None:
        with short_lived():
            process_batch(batch)

    run_stream(
        stream.sparkSession,
        stream.writeStream.outputMode("update").foreachBatch(handle_batch),
        output_dir,
        trigger_config,
    )
