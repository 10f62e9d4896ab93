"""Interval-based reachability index for directed graphs, which avoids storing a row for every pair of nodes.

In the Euler tour of a spanning forest, a node's descendants form one contiguous range. Its reachable set is that
range plus the ranges reached through non-tree edges, with nested ranges removed (Agrawal, Borgida and Jagadish,
1989). A tree of any shape therefore needs one row per node, and cycles need no special handling. Every iteration is
checkpointed, so losing an executor costs at most one iteration.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
)

from patchloom.operators.blocks import (
    split_ranges_into_blocks,
    explode_enclosing_blocks,
)
from patchloom.operators.forest import choose_parents, build_euler_tour
from patchloom.operators.ordered import with_previous, with_running_min
from patchloom.operators.stretches import CHUNK_ROWS, map_sorted_chunks
from patchloom.sources.scratch import (
    LoopCheckpoint,
    materialize,
    materialize_with_count,
)

_RANGE_COLUMNS = ["via", "place", "stop"]
# Memory cap: a task defers to the distributed iterations before exceeding this many ranges per edge of a full chunk.
_RANGES_PER_EDGE = 16


@dataclass
class ReachabilityIndex:
    """Reachability index of a directed graph.

    Attributes:
        line: The Euler tour of the spanning forest.
        places: Each ``node`` with the start (``place``) and end (``stop``) of its subtree range.
        ranges: Each ``node`` with the disjoint ranges, from ``place`` up to ``stop``, that cover its reachable set.
        levels: The number of block sizes needed to decompose the longest range.
    """

    line: DataFrame
    places: DataFrame
    ranges: DataFrame
    levels: int

    @cached_property
    def valleys(self) -> DataFrame:
        """The minimum depth in each ``block`` and its tour position, as the struct ``lowest``."""
        blocks = explode_enclosing_blocks(self.line, self.levels).groupBy("block")
        return materialize(blocks.agg(expr("min(struct(depth, place)) AS lowest")))


def _drop_nested_ranges(existing: DataFrame, candidates: DataFrame) -> DataFrame:
    """Merge both inputs and keep each node's outermost ranges, flagging those not in ``existing`` as ``fresh``."""
    merged = existing.withColumn("fresh", lit(False)).unionByName(
        candidates.withColumn("fresh", lit(True))
    )
    deduplicated = (
        merged.groupBy("node", *_RANGE_COLUMNS)
        .agg(F.min("fresh").alias("fresh"))
        .withColumn("back", -col("stop"))
    )
    with_coverage = with_running_min(
        deduplicated, ["node"], ["place"], "back", "covered"
    )
    return with_coverage.filter("covered IS NULL OR back < covered").drop(
        "back", "covered"
    )


def _propagate_ranges_locally(
    edges: DataFrame, subtree_ranges: DataFrame, chunk_rows: int
) -> DataFrame:
    """Find the outermost ranges that each ``node`` reaches through the edges of one chunk, iterating in memory."""

    def compute_closure(chunk: pa.Table) -> pa.Table:
        bounds = np.stack(
            [chunk[name].to_numpy() for name in ("opens", "place", "closes", "stop")]
        )
        positions, ranks = np.unique(bounds.ravel(), return_inverse=True)
        width = len(positions)
        ranks = ranks.reshape(bounds.shape)
        (sources, targets), (node_ids, stops, ancestors) = ranks[:2], np.full(
            (3, width), -1
        )
        node_ids[sources], node_ids[targets], stops[ranks[:2]] = (
            chunk["source"],
            chunk["target"],
            ranks[2:],
        )
        is_descendant = (sources < targets) & (targets < stops[sources])
        np.maximum.at(ancestors, targets[is_descendant], sources[is_descendant])
        ancestors = np.where(ancestors < 0, np.arange(width), ancestors)

        # Each (node, range) pair is packed into one integer that sorts by node and then by range start.
        def keep_outermost(*candidates: np.ndarray) -> np.ndarray:
            pairs = np.unique(np.concatenate(candidates))
            ends = pairs // width * width + stops[pairs % width]
            return pairs[ends == np.maximum.accumulate(ends)]

        prev_pairs, pairs = None, keep_outermost(
            sources * width + sources, sources * width + targets
        )
        while True:
            nodes, reached = np.divmod(pairs[pairs // width != pairs % width], width)
            end_offsets = np.searchsorted(nodes, reached, "right")
            counts = end_offsets - np.searchsorted(nodes, reached)
            if (
                np.array_equal(prev_pairs, pairs)
                or len(pairs) + counts.sum() > _RANGES_PER_EDGE * chunk_rows
            ):
                return pa.table(
                    [
                        node_ids[nodes],
                        node_ids[reached],
                        positions[reached],
                        positions[stops[reached]],
                    ],
                    ["node", *_RANGE_COLUMNS],
                )
            transitive = reached[
                np.repeat(end_offsets - np.cumsum(counts), counts)
                + np.arange(counts.sum())
            ]
            next_pairs = keep_outermost(
                pairs,
                ancestors[nodes] * width + reached,
                np.repeat(nodes, counts) * width + transitive,
            )
            prev_pairs, pairs, ancestors = pairs, next_pairs, ancestors[ancestors]

    edge_ranges = edges.join(subtree_ranges.toDF("source", "opens", "closes"), "source")
    edge_ranges = edge_ranges.join(
        subtree_ranges.toDF("target", "place", "stop"), "target"
    )
    return map_sorted_chunks(
        edge_ranges,
        ["opens", "place"],
        compute_closure,
        "node long, via long, place long, stop long",
        chunk_rows,
    )


def _compute_reachable_ranges(
    edges: DataFrame, ancestors: DataFrame, subtree_ranges: DataFrame, chunk_rows: int
) -> DataFrame:
    """Return the outermost ranges that cover the reachable set of each ``node``.

    Each iteration propagates the ranges that a node reaches twice as far up the forest (pointer jumping), and adds
    the ranges that are transitively reachable from them.
    """
    own_ranges = subtree_ranges.selectExpr("node", "node AS via", "place", "stop")
    ranges = own_ranges.union(
        materialize(_propagate_ranges_locally(edges, subtree_ranges, chunk_rows))
    ).withColumn("fresh", lit(True))
    range_checkpoint = LoopCheckpoint()
    ancestor_checkpoint = LoopCheckpoint()
    while True:
        reached = ranges.filter("via <> node")
        transitive = reached.selectExpr(
            "node AS heir", "via AS node", "fresh AS newly"
        ).join(reached, "node")
        propagated = (
            ancestors.toDF("node", "heir")
            .join(reached, "node")
            .select("heir", *_RANGE_COLUMNS)
        )
        candidates = propagated.union(
            transitive.filter("newly OR fresh").select("heir", *_RANGE_COLUMNS)
        ).toDF("node", *_RANGE_COLUMNS)
        ranges, num_added = range_checkpoint.advance(
            _drop_nested_ranges(ranges, candidates), count_if("fresh")
        )
        if not num_added:
            return ranges.select("node", "place", "stop")
        next_ancestors = (
            ancestors.toDF("node", "via")
            .join(ancestors.toDF("via", "parent"), "via")
            .drop("via")
        )
        ancestors, _ = ancestor_checkpoint.advance(next_ancestors, count("*"))


def build_reachability_index(
    nodes: DataFrame, edges: DataFrame, chunk_rows: int = CHUNK_ROWS
) -> ReachabilityIndex:
    """Build the index from distinct ``nodes`` and the ``edges`` (``source``, ``target``) between them.

    Nodes get integer IDs in sort order, so iterations shuffle only integers. Each task holds ``chunk_rows`` rows at
    a time. The fewer edges connect nodes that are far apart in that order, the fewer iterations are checkpointed.
    """
    node_ids = materialize(
        nodes.orderBy("node").select(
            "node", monotonically_increasing_id().alias("number")
        )
    )
    for endpoint in ("source", "target"):
        edges = (
            edges.join(node_ids.withColumnRenamed("node", endpoint), endpoint)
            .withColumn(endpoint, col("number"))
            .drop("number")
        )
    edges = materialize(
        edges.filter("source <> target").select("source", "target").distinct()
    )
    parents = choose_parents(edges)
    tour = build_euler_tour(
        node_ids.selectExpr("number AS node"), parents, chunk_rows
    ).withColumnRenamed("node", "number")
    subtree_ranges = tour.groupBy("number").agg(
        F.min("place").alias("place"), F.max("place").alias("stop")
    )
    positions, max_length = materialize_with_count(
        node_ids.join(subtree_ranges, "number"), expr("coalesce(max(stop - place), 1)")
    )
    ranges = _compute_reachable_ranges(
        edges,
        parents,
        positions.selectExpr("number AS node", "place", "stop"),
        chunk_rows,
    )
    ranges = materialize(
        node_ids.join(ranges.withColumnRenamed("node", "number"), "number").drop(
            "number"
        )
    )
    return ReachabilityIndex(
        tour, positions.drop("number"), ranges, max_length.bit_length()
    )


def sum_reachable(index: ReachabilityIndex, amounts: DataFrame) -> DataFrame:
    """Sum ``amount`` over the reachable set of each ``node``, including itself. Nodes that reach no amount are omitted."""
    total = F.sum("amount").alias("amount")
    block_totals = materialize(
        explode_enclosing_blocks(index.places.join(amounts, "node"), index.levels)
        .groupBy("block")
        .agg(total)
    )
    return (
        split_ranges_into_blocks(index.ranges)
        .join(block_totals, "block")
        .groupBy("node")
        .agg(total)
    )


def _compute_block_totals(index: ReachabilityIndex, members: DataFrame) -> DataFrame:
    """Compute an ``amount`` per ``block`` such that the blocks of a subtree range sum to its distinct element count.

    Each occurrence of an element adds 1. Each pair of consecutive occurrences subtracts 1 at the minimum-depth position
    between them (their lowest common ancestor), which lies in exactly those subtrees that contain both.
    """
    pairs = with_previous(
        members.selectExpr("element", "place AS stop"),
        ["element"],
        ["stop"],
        "stop",
        "place",
    )
    pair_blocks = split_ranges_into_blocks(
        pairs.filter(f"stop - place < {2**index.levels}")
        .groupBy("place", "stop")
        .count()
    )
    common_ancestors = (
        pair_blocks.join(index.valleys, "block")
        .groupBy("place", "stop", "count")
        .agg(F.min("lowest").alias("fork"))
    )
    deltas = members.selectExpr("place", "1L AS amount").union(
        common_ancestors.selectExpr("fork.place", "-count")
    )
    total = F.sum("amount").alias("amount")
    return materialize(
        explode_enclosing_blocks(deltas.groupBy("place").agg(total), index.levels)
        .groupBy("block")
        .agg(total)
    )


def _count_range_occurrences(index: ReachabilityIndex, members: DataFrame) -> DataFrame:
    """Count how many ``ranges`` of each ``node`` contain each ``element``, for pairs where the count may exceed one."""
    extents = members.groupBy("element").agg(
        F.min("place").alias("low"), F.max("place").alias("high")
    )
    element_blocks = explode_enclosing_blocks(
        members.join(materialize(extents.filter("low < high")), "element"), index.levels
    )
    cross_block_elements = (
        element_blocks.filter("shiftright(low, level) < shiftright(high, level)")
        .select("block", "element")
        .distinct()
    )
    multi_ranges = index.ranges.join(
        index.ranges.groupBy("node").count().filter("count > 1"), "node", "left_semi"
    )
    matches = split_ranges_into_blocks(multi_ranges).join(cross_block_elements, "block")
    return matches.groupBy("node", "element").agg(
        count_distinct("place").alias("ranges")
    )


def count_reachable(index: ReachabilityIndex, members: DataFrame) -> DataFrame:
    """Count the ``nodes`` reachable from each ``node``, including itself, and their distinct ``elements``.

    ``members`` must be a materialized table of distinct pairs of a node's ``place`` and an ``element``. Only nodes with
    multiple ranges are joined to elements, and only to elements that span more than one block.
    """
    node_counts = index.ranges.selectExpr(
        "node", "(stop - place + 1) div 2 AS nodes", "0L AS elements"
    )
    element_counts = (
        split_ranges_into_blocks(index.ranges)
        .join(_compute_block_totals(index, members), "block")
        .selectExpr("node", "0", "amount")
    )
    partial_counts = node_counts.union(element_counts).union(
        _count_range_occurrences(index, members).selectExpr("node", "0", "1 - ranges")
    )
    return partial_counts.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in ("nodes", "elements"))
    )
