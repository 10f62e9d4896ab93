"""Skew handling for hot keys: rows duplicated so often, id included, that the duplicates alone would overload a task.

Operators partition rows by a hash of id and content. That spreads out rows that share only an id or only a text, but
it cannot separate identical rows. A narrow, pre-aggregated count detects them, so they can be distributed round-robin
or deduplicated before any text is shuffled.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from patchloom.sources.scratch import materialize

# Per-row size on top of the text, so that empty documents also count toward the block size.
_ROW_OVERHEAD_BYTES = 64
_BLOCKS_PER_TASK = 8


class SkewProfile:
    """A table's size (``total_bytes``) and number of hot keys (``floods``).

    A hot key is a value of the key expression ``lot`` shared by multiple rows that together exceed ``task_bytes``.
    """

    def __init__(self, df: DataFrame, lot: Column, row_bytes: Column, task_bytes: int):
        key_sizes = df.groupBy(lot.alias("lot")).agg(
            count("*").alias("rows"), F.sum(row_bytes).alias("bytes")
        )
        is_hot_key = (col("rows") > 1) & (col("bytes") > task_bytes)
        self.total_bytes, self.floods = key_sizes.agg(
            zeroifnull(F.sum("bytes")), count_if(is_hot_key)
        ).first()
        self._lot = lot
        self._flooded = (
            materialize(key_sizes.filter(is_hot_key).select("lot"))
            if self.floods
            else None
        )

    def calm(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that do not have a hot key."""
        return self._joined(df, "left_anti") if self.floods else df

    def flooding(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that have a hot key."""
        return self._joined(df, "left_semi") if self.floods else df.limit(0)

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        # The hot keys are materialized, so Spark broadcasts them only if there are few, and otherwise uses a skew join.
        return df.join(self._flooded, self._lot == self._flooded["lot"], how)


def _lot() -> Column:
    return xxhash64("doc_id", "text")


def _profile_skew(docs: DataFrame, task_bytes: int) -> SkewProfile:
    return SkewProfile(
        docs, _lot(), zeroifnull(octet_length("text")) + _ROW_OVERHEAD_BYTES, task_bytes
    )


def assign_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return the documents with a leading ``block`` column, and their total size in bytes.

    Each block holds about ``block_bytes``. The block depends only on id and text, so it is stable across task retries.
    Rows with a hot key are assigned round-robin instead, then materialized so a retry cannot reassign them either.
    """
    profile = _profile_skew(docs, block_bytes)
    num_blocks = lit(max(1, math.ceil(profile.total_bytes / block_bytes)))
    assigned = profile.calm(docs).select(pmod(_lot(), num_blocks).alias("block"), "*")
    if profile.floods:
        salt = monotonically_increasing_id() + F.hash(spark_partition_id())
        assigned = assigned.union(
            materialize(
                profile.flooding(docs).select(
                    pmod(salt, num_blocks).alias("block"), "*"
                )
            )
        )
    return assigned, profile.total_bytes


def repartition_for_grouping(df: DataFrame, num_blocks: float, *keys: str) -> DataFrame:
    """Repartition ``df``, whose size is ``num_blocks`` blocks, by ``keys`` so that each task groups only a few blocks.

    If the session has enough shuffle partitions, ``df`` is returned unchanged and the grouping's own shuffle does this.
    """
    num_partitions = math.ceil(num_blocks / _BLOCKS_PER_TASK)
    has_enough_partitions = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) >= num_partitions
    )
    return df if has_enough_partitions else df.repartition(num_partitions, *keys)


def deduplicate_hot_keys(docs: DataFrame, task_bytes: int) -> DataFrame:
    """Deduplicate only the rows with a hot key, for operations whose result does not depend on duplicates."""
    profile = _profile_skew(docs, task_bytes)
    if not profile.floods:
        return docs
    return profile.calm(docs).union(
        materialize(profile.flooding(docs).dropDuplicates(["doc_id", "text"]))
    )
