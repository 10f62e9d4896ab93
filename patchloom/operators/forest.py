"""Euler tour of a directed graph's spanning forest, in which each node's descendants form one contiguous range.

The tour enters a node, visits its children, and exits the node. Each step points to its predecessor, so list ranking
numbers all steps in a logarithmic number of checkpointed iterations (Tarjan and Vishkin, 1985).

Node IDs are non-negative integers. Node n has entry step 2n and exit step 2n + 1.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, when

from patchloom.operators.ordered import with_previous, with_running_total
from patchloom.operators.stretches import CHUNK_ROWS, map_sorted_chunks
from patchloom.sources.scratch import LoopCheckpoint, materialize

_MAX_STEP_ID = 2**62


def choose_parents(edges: DataFrame) -> DataFrame:
    """Select one predecessor as the ``parent`` of each ``node`` that has an incoming edge.

    Predecessors with a high ratio of in-degree to out-degree are preferred. This keeps a long path intact when side
    branches or a high-fan-out node also point into it.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, 0, 1, target, 1, 0) AS (source, ins, outs)"
    )
    degrees = (
        endpoints.groupBy("source")
        .agg(F.sum("ins").alias("ins"), F.sum("outs").alias("outs"))
        .filter("outs > 0")
    )
    candidates = edges.join(materialize(degrees), "source").groupBy(
        col("target").alias("node")
    )
    return materialize(
        candidates.agg(expr("max(struct(ins / outs, ins, source)).source AS parent"))
    )


def _build_tour_steps(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """Return the entry and exit ``step`` of each node, each with its predecessor in ``back``."""
    entry_sql = "2 * node, coalesce(2 * elder + 1, 2 * parent)"
    exit_sql = "2 * node + 1, coalesce(2 * youngest + 1, 2 * node)"
    siblings = with_previous(parents, ["parent"], ["node"], "node", "elder")
    last_children = (
        parents.groupBy("parent").agg(F.max("node")).toDF("node", "youngest")
    )
    linked = nodes.join(siblings, "node", "left").join(last_children, "node", "left")
    return materialize(
        linked.selectExpr(f"stack(2, {entry_sql}, {exit_sql}) AS (step, back)")
    )


def _rank_steps_locally(steps: DataFrame, chunk_rows: int) -> DataFrame:
    """Rank steps within each chunk by in-memory pointer jumping.

    Each ``step`` gets the ``head`` of the ``span`` consecutive steps resolved within its chunk, and a ``back`` pointer
    to the step that precedes them.
    """

    def rank_chunk(chunk: pa.Table) -> pa.Table:
        step = chunk["step"].to_numpy()
        prev = chunk["back"].fill_null(-1).to_numpy().copy()
        num_steps, has_prev = len(step), prev >= 0
        head = has_prev * num_steps + np.arange(num_steps)
        rank = np.zeros_like(step)
        span = np.ones_like(step)
        while len(active := np.flatnonzero(np.isin(prev, step))):
            prev_idx = np.searchsorted(step, prev[active])
            curr_head = head[active]
            prev_head = head[prev_idx]
            rank[active] = np.where(
                prev_head < curr_head, rank[prev_idx] + span[active], rank[active]
            )
            prev[active] = np.where(prev_head == curr_head, -1, prev[prev_idx])
            head[active], span[active] = (
                np.minimum(curr_head, prev_head),
                span[active] + span[prev_idx],
            )
        head = pa.StructArray.from_arrays(
            [head >= num_steps, step[head % num_steps], rank],
            ["follows", "walk", "turn"],
        )
        return pa.table(
            {
                "step": step,
                "back": pa.array(prev, mask=prev < 0),
                "span": span,
                "head": head,
            }
        )

    schema = "step long, back long, span long, head struct<follows: boolean, walk: long, turn: long>"
    return map_sorted_chunks(steps, ["step"], rank_chunk, schema, chunk_rows)


def _rank_steps(steps: DataFrame, chunk_rows: int) -> DataFrame:
    """Rank each ``step`` by pointer jumping, returning its tour in ``head.walk`` and its rank in ``head.turn``.

    A tour's head is the step with no predecessor or, in a cycle, the smallest step, detected when it is seen twice.
    """
    checkpoint = LoopCheckpoint()
    state, num_unresolved = checkpoint.advance(
        _rank_steps_locally(steps, chunk_rows), count("back")
    )
    while num_unresolved:
        head = least("head", col("seen").withField("turn", expr("seen.turn + span")))
        prev = when(col("seen.walk") != col("head.walk"), col("further"))
        joined = state.dropna().join(
            state.toDF("back", "further", "more", "seen"), "back"
        )
        doubled = joined.select("step", prev, expr("span + more"), head)
        state, num_unresolved = checkpoint.advance(
            state.filter("back IS NULL").union(doubled), count("back")
        )
    return state


def build_euler_tour(
    nodes: DataFrame, parents: DataFrame, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Return an entry and an exit row per ``node``, each with its tour position ``place`` and the ``depth`` after it.

    Node intervals are properly nested, and every node inside an interval is a descendant of that interval's node.
    If the parent pointers form a cycle, the tour is cut at an arbitrary step. A node left open by the cut exits at
    the end of the tour, so its interval omits some descendants.
    """
    steps = _rank_steps(_build_tour_steps(nodes, parents), chunk_rows)
    entries, exits = (
        steps.filter(f"step % 2 = {parity}").selectExpr("step div 2", "head")
        for parity in (0, 1)
    )
    visits = entries.toDF("node", "opens").join(exits.toDF("node", "closes"), "node")
    exit_rank = f"if(closes.walk = opens.walk AND closes.turn > opens.turn, closes.turn, {_MAX_STEP_ID} - opens.turn)"
    events = visits.selectExpr(
        "0 line",
        "node",
        "opens.walk",
        f"stack(2, opens.turn, 1, {exit_rank}, -1) (turn, rise)",
    )
    tour = with_running_total(events, ["line"], ["walk", "turn"], "rise")
    return materialize(
        tour.selectExpr("node", "position AS place", "running_total AS depth")
    )
