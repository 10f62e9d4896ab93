"""Shared classifier utilities: n-gram feature hashing and bounded sampling of labelled examples."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from patchloom.sources.scratch import materialize

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def to_code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def hash_ngrams_to_buckets(
    symbols: np.ndarray, max_n: int, bucket_bits: int
) -> Iterator[np.ndarray]:
    """For each n from 1 to ``max_n``, yield the hash bucket of every n-gram, out of ``2 ** bucket_bits`` buckets."""
    hashes = np.ones(len(symbols) + 1, np.uint32)
    for offset in range(max_n):
        hashes = (
            (hashes[:-1] ^ hashes[:-1] >> 15) + symbols[offset:]
        ) * _HASH_MULTIPLIER
        yield hashes >> 32 - bucket_bits


def sample_examples(labelled_df: DataFrame, limit: int, balanced: bool) -> DataFrame:
    """Sample up to ``limit`` distinct (``key``, ``label``) rows by hash and return them with a broadcast hint.

    If ``balanced``, each label gets a roughly equal share, or all its rows if it has fewer. Drops rows with nulls.
    """
    examples_df = (
        labelled_df.dropna()
        .distinct()
        .withColumn("stratum", col("label") if balanced else lit(0))
    )
    examples_df = materialize(
        examples_df.withColumn("lot", xxhash64("key", "label") / 2.0**64 + 0.5)
    )
    stratum_counts_df = materialize(examples_df.groupBy("stratum").count())
    # Estimate each row's rank within its stratum. The filter is only an optimization to shrink the final sort.
    ranked_df = examples_df.join(stratum_counts_df, "stratum").withColumn(
        "place", col("lot") * col("count")
    )
    sample_df = (
        ranked_df.filter(col("place") <= 2 * limit + 64)
        .orderBy("place", "key", "label")
        .limit(limit)
    )
    return broadcast(sample_df.select("key", "label"))
