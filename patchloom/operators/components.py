"""Connected components in a logarithmic number of iterations.

Each iteration is materialized in the shared scratch folder, so losing an executor costs at most one iteration. Joins
are sort-merge joins of materialized tables, so they can spill to disk and adaptive query execution can split the
partitions skewed by high-degree nodes.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from patchloom.sources.scratch import materialize, materialize_with_count

# Approximate limit on the number of edges that a task holds in memory during union-find.
MAX_EDGES_PER_TASK = 500_000


def _find_representatives(
    edges: DataFrame, seed: int, edges_per_task: int
) -> DataFrame:
    """Map each ``node`` to its representative (``leader``): the lowest-hash node found to be connected to it.

    Each task runs union-find on its local edges. This covers at least a node's neighbours, and often far more.
    """

    def union_find(edge_table: pa.Table) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            edge_table["source"].chunks + edge_table["target"].chunks
        )
        node_ids = endpoints.field("node").dictionary_encode().indices.to_numpy()
        nodes = endpoints.take(np.unique(node_ids, return_index=True)[1])
        hash_order = np.argsort(nodes.field("lot").to_numpy())
        nodes, pairs, roots = (
            nodes.take(hash_order),
            np.argsort(hash_order)[node_ids].reshape(2, -1),
            np.arange(len(nodes)),
        )
        while (pairs[0] != pairs[1]).any():
            np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            pairs = roots[pairs]
        return pa.record_batch(
            [nodes.field("node"), nodes.take(roots)], ["node", "leader"]
        )

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in (
            batch.slice(start, edges_per_task)
            for batch in batches
            for start in range(0, len(batch), edges_per_task)
        ):
            buffer.append(chunk)
            if sum(map(len, buffer)) >= edges_per_task:
                yield union_find(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield union_find(pa.Table.from_batches(buffer))

    hashed_edges = edges.selectExpr(
        *(
            f"struct(xxhash64({seed}, {col}) AS lot, {col} AS node) {col}"
            for col in edges.columns
        )
    )
    candidates = hashed_edges.mapInArrow(
        find_candidates,
        hashed_edges.selectExpr("source.node", "source AS leader").schema,
    )
    return materialize(
        candidates.groupBy("node").agg(expr("min(leader).node AS leader"))
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        mapping = representatives.withColumnRenamed("node", endpoint).hint("merge")
        edges = (
            edges.join(mapping, endpoint)
            .drop(endpoint)
            .withColumnRenamed("leader", endpoint)
        )
    ordered_endpoints = [
        "least(source, target) AS source",
        "greatest(source, target) AS target",
    ]
    return edges.filter("source <> target").selectExpr(*ordered_endpoints).distinct()


def connected_components(
    edges: DataFrame, edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each non-isolated ``node`` with a representative node of its ``component``. Edges are undirected.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into a connected node with a
    lower hash, which shrinks the graph by a constant factor per iteration regardless of its topology.
    """
    remaining_edges = edges.filter("source <> target").select("source", "target")
    mappings = []
    while True:
        remaining_edges, num_edges = materialize_with_count(remaining_edges, count("*"))
        num_tasks = max(1, math.ceil(num_edges / edges_per_task))
        mappings.append(
            _find_representatives(
                remaining_edges.coalesce(num_tasks), len(mappings), edges_per_task
            )
        )
        # A single task processed all remaining edges, so none are left between representatives.
        if num_tasks == 1:
            break
        remaining_edges = _contract_edges(remaining_edges, mappings[-1])

    # Later mappings are smaller, so composing them in reverse order processes each node only once.
    components = mappings.pop().toDF("node", "component")
    for mapping in reversed(mappings):
        joined = mapping.join(
            components.withColumnRenamed("node", "leader").hint("merge"),
            "leader",
            "left",
        )
        components = joined.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return components
