"""Greedy set cover where each node covers the elements of all nodes it can reach, without enumerating the sets."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from patchloom.operators.blocks import (
    split_ranges_into_blocks,
    explode_enclosing_blocks,
)
from patchloom.operators.reach import ReachabilityIndex, count_reachable
from patchloom.sources.scratch import materialize, materialize_with_count


def _best_node_per_element(index: ReachabilityIndex, members: DataFrame) -> DataFrame:
    """Return the ``best`` node covering each ``element``: the highest gain, with ties broken by the smallest node."""
    candidates = split_ranges_into_blocks(
        index.ranges.join(
            count_reachable(index, members).filter("elements > 0"), "node"
        )
    )
    best_per_block = materialize(
        candidates.groupBy("block").agg(
            expr("min(struct(-elements AS loss, node)) AS bid")
        )
    )
    return (
        explode_enclosing_blocks(members, index.levels)
        .join(best_per_block, "block")
        .groupBy("element")
        .agg(F.min("bid").alias("best"))
    )


def greedy_set_cover(index: ReachabilityIndex, members: DataFrame) -> DataFrame:
    """Repeatedly select the node that covers the most uncovered elements, breaking ties by the smallest node.

    ``members`` lists each node's own elements as (``place``, ``element``) rows. Returns each selected ``node`` with
    its ``gain``, the number of newly covered elements. Sort by descending gain, then node, for the selection order.

    Each iteration selects all nodes that outrank every node they overlap. Gains never increase, so no overlapping
    node can be selected first, and the sequential greedy algorithm would select the same nodes with the same gains.
    """
    members = materialize(members.select("place", "element").distinct())
    selections = []
    while True:
        best_per_element = materialize(_best_node_per_element(index, members))
        selected = (
            best_per_element.groupBy("best")
            .agg(count("*").alias("gain"))
            .filter("gain = -best.loss")
        )
        selections.append(selected.select("best.node", "gain"))
        uncovered = members.join(
            best_per_element.join(selected, "best", "left_anti"), "element", "left_semi"
        )
        members, num_remaining = materialize_with_count(uncovered, count("*"))
        if not num_remaining:
            return materialize(reduce(DataFrame.union, selections))
