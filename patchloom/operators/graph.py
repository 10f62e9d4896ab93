"""Reachability across many directed graphs at once, with no limit on path length.

Edges have a ``source``, a ``target`` and a scope column that identifies their graph, and are scanned more than once.
Graphs of all sizes use the same iterative joins. Each iteration is checkpointed to the shared scratch directory, so
losing an executor costs at most one iteration.
"""

from collections import defaultdict, deque
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, expr, lit

from patchloom.operators.reach import (
    ReachabilityIndex,
    build_reachability_index,
    sum_reachable,
)
from patchloom.operators.stretches import CHUNK_ROWS, map_sorted_chunks
from patchloom.sources.scratch import (
    LoopCheckpoint,
    materialize,
    materialize_with_count,
)


def _set_fingerprint(member_col: str) -> Column:
    """Aggregate a set of distinct members into a 120-bit fingerprint without collecting them."""
    halves = (
        f"bit_xor(bigint(conv(substring(md5(string({member_col})), {start}, 15), 16, 10)))"
        for start in (1, 17)
    )
    return array(*map(expr, halves))


def _extend_paths(prefixes: DataFrame, suffixes: DataFrame, scope: str) -> DataFrame:
    """Concatenate each path in ``prefixes`` with the paths in ``suffixes`` that start where it ends."""
    left = prefixes.selectExpr(scope, "source", "target AS via", "hops AS earlier")
    right = suffixes.selectExpr(scope, "source AS via", "target", "hops")
    joined = left.join(right, [scope, "via"]).filter("source <> target")
    return joined.selectExpr(scope, "source", "target", "earlier + hops AS hops")


def _keep_shortest_paths(paths: DataFrame, scope: str) -> DataFrame:
    return paths.groupBy(scope, "source", "target").agg(F.min("hops").alias("hops"))


def _find_contractible_nodes(edges: DataFrame, scope: str, seed: int) -> DataFrame:
    """Return an independent set of nodes that are cheap to contract."""
    endpoints = edges.selectExpr(
        scope,
        "stack(2, source, target, 0, 1, target, source, 1, 0) AS (node, other, ins, outs)",
    )
    degrees = endpoints.groupBy(scope, "node").agg(
        F.sum("ins").alias("ins"), F.sum("outs").alias("outs")
    )
    candidates = degrees.filter("ins > 0 AND ins * outs <= 2 * (ins + outs)").select(
        scope, "node"
    )
    outranking = endpoints.filter(
        f"xxhash64({seed}, node) < xxhash64({seed}, other)"
    ).join(candidates, [scope, "node"], "left_semi")
    return candidates.join(
        outranking.selectExpr(scope, "other AS node"), [scope, "node"], "left_anti"
    )


def _contract_to_core(
    edges: DataFrame, scope: str
) -> tuple[DataFrame, list[tuple[DataFrame, DataFrame]]]:
    """Contract graphs to their dense cores by replacing nodes with shortcut edges.

    Distances between the remaining nodes are preserved. Each iteration removes about a third of any chain, tree or
    narrow ladder graph. Returns the core's edges and, per iteration, the incoming and outgoing edges of removed nodes.
    """
    edges, layers = (
        edges.filter("source <> target").selectExpr(
            scope, "source", "target", "1 AS hops"
        ),
        [],
    )
    while True:
        edges = materialize(_keep_shortest_paths(edges, scope))
        removed, flagged = (
            _find_contractible_nodes(edges, scope, seed=len(layers)),
            edges,
        )
        for endpoint in ("source", "target"):
            flagged = flagged.join(
                removed.selectExpr(scope, f"node {endpoint}", f"true {endpoint}_goes"),
                [scope, endpoint],
                "left",
            )
        flagged, num_affected = materialize_with_count(flagged, count("target_goes"))
        if not num_affected:
            return edges, layers
        in_edges, out_edges, unaffected = (
            flagged.filter(condition).select(*edges.columns)
            for condition in (
                "target_goes",
                "source_goes",
                "coalesce(source_goes, target_goes) IS NULL",
            )
        )
        edges = unaffected.unionByName(_extend_paths(in_edges, out_edges, scope))
        layers.append((in_edges, out_edges))


def _build_scoped_index(
    edges: DataFrame, scope: str, chunk_rows: int = CHUNK_ROWS
) -> ReachabilityIndex:
    """Build one reachability index over all graphs, keyed by a struct of the scope and ``node``."""
    edges = edges.selectExpr(
        *(
            f"struct({scope}, {endpoint} AS node) AS {endpoint}"
            for endpoint in ("source", "target")
        )
    )
    return build_reachability_index(
        edges.selectExpr("explode(array(source, target)) AS node").distinct(),
        edges,
        chunk_rows,
    )


def _find_local_paths(edges: DataFrame, scope: str, chunk_rows: int) -> DataFrame:
    """Find the best path to each node within a chunk, by breadth-first search from each root in descending order."""
    schema = edges.selectExpr(scope, "source", "target", "int(NULL) AS hops").schema

    def search_chunk(chunk: pa.Table) -> pa.Table:
        scope_ids = (
            chunk[scope]
            .combine_chunks()
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
        node_ids = (
            pa.concat_arrays(chunk["source"].chunks + chunk["target"].chunks)
            .dictionary_encode()
            .indices.to_numpy()
        )
        sources, targets = (
            scope_ids * len(node_ids) + node_ids.reshape(2, -1)
        ).tolist()
        out_edges, paths = defaultdict(list), {}
        for edge, source in enumerate(sources):
            out_edges[source].append(edge)
        for first_edge in np.flatnonzero(chunk["rooted"])[::-1].tolist():
            queue = deque([(sources[first_edge], 1)])
            while queue:
                node, hops = queue.popleft()
                for last_edge in out_edges.pop(node, ()):
                    if targets[last_edge] not in paths:
                        paths[targets[last_edge]] = first_edge, last_edge, hops
                        queue.append((targets[last_edge], hops + 1))
        first_edge, last_edge, hops = (
            np.array(list(paths.values()), np.int32).reshape(-1, 3).T
        )
        endpoints = chunk["source"].take(first_edge), chunk["target"].take(last_edge)
        return pa.table([chunk[scope].take(last_edge), *endpoints, hops], schema.names)

    return map_sorted_chunks(
        edges, [scope, "source", "target"], search_chunk, schema, chunk_rows
    )


def _relax_paths(paths: DataFrame, edges: DataFrame, scope: str) -> DataFrame:
    """Extend the newly improved (``fresh``) paths by one edge and keep the best path to each ``target``."""
    extended = _extend_paths(paths.filter("fresh"), edges, scope).withColumn(
        "fresh", lit(True)
    )
    candidates = (
        paths.withColumn("fresh", lit(False))
        .unionByName(extended)
        .groupBy(scope, "target")
    )
    best = candidates.agg(
        expr("max(struct(source, -hops AS nearness, NOT fresh AS known)) AS best")
    )
    return best.selectExpr(
        scope,
        "best.source",
        "target",
        "-best.nearness AS hops",
        "NOT best.known AS fresh",
    )


def _find_best_paths(edges: DataFrame, scope: str, chunk_rows: int) -> DataFrame:
    """For each ``target`` reachable from a root, return the greatest such root as ``source`` and its minimum ``hops``.

    That root is also the greatest root of every node on the path, so each node propagates only one path. Graphs that
    have not converged after the per-chunk search are searched again over contraction shortcuts to limit iterations.
    """
    local_paths = materialize(_find_local_paths(edges, scope, chunk_rows)).withColumn(
        "fresh", lit(True)
    )
    relaxed = _relax_paths(local_paths, edges.withColumn("hops", lit(1)), scope)
    relaxed, num_improved = materialize_with_count(relaxed, count_if("fresh"))
    if not num_improved:
        return relaxed.drop("fresh")
    unconverged = materialize(relaxed.filter("fresh").select(scope).distinct())
    edges = edges.join(unconverged, scope, "left_semi")
    core, layers = _contract_to_core(edges, scope)
    shortcuts = materialize(
        reduce(DataFrame.unionByName, (in_edges for in_edges, _ in layers), core)
    )
    paths = (
        edges.filter("rooted")
        .selectExpr(scope, "source", "source AS target", "0 hops", "true fresh")
        .distinct()
    )
    checkpoint = LoopCheckpoint()
    while num_improved:
        paths, num_improved = checkpoint.advance(
            _relax_paths(paths, shortcuts, scope), count_if("fresh")
        )
    return (
        relaxed.join(unconverged, scope, "left_anti")
        .unionByName(paths.filter("hops > 0"))
        .drop("fresh")
    )


def find_reaching_roots(
    edges: DataFrame, scope: str, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Count the ``roots`` that reach each ``target``, and return the greatest as ``source`` with its minimum ``hops``.

    A root is a node with no incoming edges. Roots with the same successors reach the same nodes at the same
    distances, so the greatest one represents the group. Node-root pairs are never materialized: root counts are
    summed over the ranges that each node reaches in the reversed graph.
    """
    edges = materialize(
        edges.filter("source <> target").select(scope, "source", "target").distinct()
    )
    join_keys = [scope, "source"]
    non_roots = edges.selectExpr(
        scope, "target AS source", "false AS rooted"
    ).distinct()
    successors = (
        edges.join(non_roots, join_keys, "left_anti")
        .groupBy(*join_keys)
        .agg(_set_fingerprint("target").alias("successors"))
    )
    root_groups = successors.groupBy(scope, "successors").agg(
        F.max("source").alias("source"), count("*").alias("amount")
    )
    root_groups = materialize(root_groups.drop("successors"))
    edges = materialize(
        edges.join(
            non_roots.union(root_groups.selectExpr(*join_keys, "true")), join_keys
        )
    )
    reverse_index = _build_scoped_index(
        edges.selectExpr(scope, "target AS source", "source AS target"),
        scope,
        chunk_rows,
    )
    roots = root_groups.selectExpr(f"struct({scope}, source AS node) AS node", "amount")
    root_counts = (
        sum_reachable(reverse_index, roots)
        .select("node.*", "amount")
        .toDF(scope, "target", "roots")
    )
    return root_counts.join(
        _find_best_paths(edges, scope, chunk_rows), [scope, "target"]
    )


def _find_core_components(core: DataFrame, scope: str) -> DataFrame:
    """Label each ``node`` with the smallest node that has the same reachable set. Such nodes are mutually reachable."""
    fingerprints = materialize(
        _build_scoped_index(core, scope)
        .ranges.groupBy("node")
        .agg(_set_fingerprint("place").alias("reached"))
    )
    components = fingerprints.groupBy("reached").agg(
        F.min("node.node").alias("component")
    )
    return (
        fingerprints.join(materialize(components), "reached")
        .filter("node.node <> component")
        .select("node.*", "component")
    )


def strongly_connected_components(edges: DataFrame, scope: str) -> DataFrame:
    """Label each ``node`` in a strongly connected component of two or more nodes with a representative ``component``.

    The cores are solved first, then the contracted nodes are restored in reverse order. A restored node joins the
    component that it has both an incoming edge from and an outgoing edge to. At most one such component exists.
    """
    core, layers = _contract_to_core(edges, scope)
    checkpoint = LoopCheckpoint()
    members, _ = checkpoint.advance(_find_core_components(core, scope), count("*"))

    def get_adjacent_components(
        layer: DataFrame, node_col: str, neighbor_col: str
    ) -> DataFrame:
        labelled = layer.join(
            members.withColumnRenamed("node", neighbor_col),
            [scope, neighbor_col],
            "left",
        )
        return labelled.selectExpr(
            scope,
            f"{node_col} AS node",
            f"coalesce(component, {neighbor_col}) AS component",
        )

    for in_edges, out_edges in reversed(layers):
        new_members = get_adjacent_components(in_edges, "target", "source").intersect(
            get_adjacent_components(out_edges, "source", "target")
        )
        members, _ = checkpoint.advance(members.unionByName(new_members), count("*"))
    return members.selectExpr(
        scope, "explode(array(node, component)) AS node", "component"
    ).distinct()
