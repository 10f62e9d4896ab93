"""Lossless prefix filtering for large sets of texts that collide under MinHash, such as heavily templated pages.

Shingles are ordered globally, rarest first. Two texts have no overlap before their first common shingle, so its
position in each text gives an upper bound on their overlap (Xiao et al., 2008). For texts that share only a template,
the first common shingle comes too late to reach the similarity threshold, so those pairs are never compared.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from patchloom.llm.minhash import MinHashMatcher
from patchloom.llm.words import iter_batch_slices
from patchloom.operators.components import connected_components
from patchloom.sources.scratch import materialize

# Number of hash buckets for shingle counts. Any ordering is lossless, so collisions only affect performance.
_NUM_BUCKETS = 1 << 20


def _to_buckets(shingles: np.ndarray) -> np.ndarray:
    return (shingles % _NUM_BUCKETS).astype(np.int32)


def _count_bucket_frequencies(
    candidates: DataFrame, matcher: MinHashMatcher
) -> np.ndarray:
    """Count the candidates' shingles in each hash bucket."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            batch["text"][batch_slice]
            for batch in batches
            for batch_slice in iter_batch_slices(batch["text"])
        ):
            buckets = _to_buckets(np.concatenate(list(matcher.hashed_sets(texts))))
            yield pa.record_batch(
                list(np.unique(buckets, return_counts=True)), ["slot", "count"]
            )

    bucket_counts = (
        candidates.select("text")
        .mapInArrow(count_shingles, "slot int, count long")
        .groupBy("slot")
        .sum("count")
        .toArrow()
    )
    frequencies = np.zeros(_NUM_BUCKETS, np.float32)
    frequencies[bucket_counts[0].to_numpy()] = bucket_counts[1].to_numpy()
    return frequencies


def _build_prefixes(candidates: DataFrame, matcher: MinHashMatcher) -> DataFrame:
    """Return each node's rarest shingles, with its ``size`` and its largest match size (``reach``) if first shared."""
    broadcast_frequencies = candidates.sparkSession.sparkContext.broadcast(
        _count_bucket_frequencies(candidates, matcher)
    )

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[batch_slice]
            for batch in batches
            for batch_slice in iter_batch_slices(batch["text"])
        ):
            entries = []
            for row, shingles in enumerate(matcher.hashed_sets(chunk["text"])):
                max_match_sizes = matcher.reaches(len(shingles))
                prefix_indices = np.argsort(
                    broadcast_frequencies.value[_to_buckets(shingles)], kind="stable"
                )[: len(max_match_sizes)]
                entries.append(
                    np.stack(
                        np.broadcast_arrays(
                            row,
                            shingles.view(np.int64)[prefix_indices],
                            len(shingles),
                            max_match_sizes,
                        )
                    )
                )
            rows, *columns = np.hstack(entries)
            node_keys = chunk.select(["node", "component"]).take(rows)
            yield pa.record_batch(
                [*node_keys.columns, *columns],
                [*node_keys.column_names, "shingle", "size", "reach"],
            )

    return materialize(
        candidates.mapInArrow(
            extract_prefixes,
            "node long, component long, shingle long, size long, reach long",
        )
    )


def find_candidate_groups(candidates: DataFrame, matcher: MinHashMatcher) -> DataFrame:
    """Return each ``node`` that may match one in another ``component``, grouped with those matches by ``circle``.

    ``candidates`` must be a materialized table with a non-blank ``text`` for each node.
    """
    prefixes = _build_prefixes(candidates, matcher)
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.min("size").alias("smallest"),
        F.max("reach").alias("farthest"),
        max_by("node", "reach").alias("target"),
        (F.min("component") < F.max("component")).alias("mixed"),
    )
    candidate_shingles = materialize(
        shingle_stats.filter("mixed AND smallest <= farthest")
    )
    edges = prefixes.join(candidate_shingles, "shingle").filter(
        "smallest <= reach AND size <= farthest"
    )
    return connected_components(
        edges.selectExpr("node AS source", "target").distinct()
    ).toDF("node", "circle")
