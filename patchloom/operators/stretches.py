"""Partition-local preprocessing for iterative graph algorithms.

Sorting rows by node keeps most small graphs within a single chunk. Per-chunk results are correct but may be
incomplete, so the same distributed loop follows for graphs of every size, with less work left to do.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

CHUNK_ROWS = 200_000


def map_sorted_chunks(
    df: DataFrame,
    order_by: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
    chunk_rows: int,
) -> DataFrame:
    """Sort ``df`` and apply ``func`` to consecutive, non-empty chunks of at most ``chunk_rows`` rows."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch_slice in (
            batch.slice(start, chunk_rows)
            for batch in batches
            for start in range(0, len(batch), chunk_rows)
        ):
            if sum(map(len, buffer)) + len(batch_slice) > chunk_rows:
                yield from func(pa.Table.from_batches(buffer)).to_batches()
                buffer = []
            buffer.append(batch_slice)
        if buffer:
            yield from func(pa.Table.from_batches(buffer)).to_batches()

    return (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .mapInArrow(process_partition, schema)
    )
