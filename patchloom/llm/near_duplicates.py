"""Near-duplicate document grouping: MinHash LSH banding, sequential Bayesian pruning, then exact verification.

Identical texts are collapsed into one node. Nodes that share an LSH bucket are candidates, but candidate pairs are
never materialized as rows. Instead, families of related nodes are partitioned into *tiles* of bounded size. Each task
compares the nodes of one or two tiles and returns only the edges that merge components. There are two passes:

1. Intra-tile: each tile is compared with itself and with the *hub* of each of its nodes, which is the best-connected
   node in that node's buckets. This pass is linear and connects a cluster of close duplicates of any size.
2. Cross-tile: in buckets that still span several tiles and components, the nodes outside the largest component are
   compared with all others. If there are too many, a lossless prefix filter on rare shingles first splits the bucket.
   Each pair is evaluated only in the first band it shares, and is pruned by signature before the texts are joined in.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    struct,
    xxhash64,
    zeroifnull,
)

from patchloom.llm.documents import (
    join_results,
    alias_passthrough_columns,
    row_key,
    text_key,
    sanitized_text,
)
from patchloom.llm.floods import deduplicate_hot_keys
from patchloom.llm.minhash import NUM_HASHES, MinHashMatcher
from patchloom.llm.prefix_filter import find_candidate_groups
from patchloom.llm.words import iter_batch_slices, binary_to_matrix
from patchloom.operators.components import connected_components
from patchloom.sources.scratch import materialize, materialize_with_count

# Fixed overhead added to each node's text size. It bounds the nodes per tile, and therefore the pairs per task.
_NODE_BYTES = 1 << 12
_TILE_BYTES = 1 << 22
# Families smaller than 1 / _SMALL_PART of a tile are placed in shared tiles.
_SMALL_PART = 8
# Above this many nodes outside a bucket's largest component, prefix filtering is cheaper than comparing all pairs.
_CROWD = 64


def _build_nodes(docs: DataFrame, matcher: MinHashMatcher) -> DataFrame:
    """Return one ``node`` per distinct text, with its sketch, its ``weight`` and the ``first`` row containing it."""
    sketch_type = pa.struct({"n_shingles": pa.int64(), "signature": pa.binary()})

    @arrow_udf("n_shingles long, signature binary")
    def compute_sketch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                row
                for batch_slice in iter_batch_slices(texts)
                for row in matcher.sketches(texts[batch_slice])
            ],
            sketch_type,
        )

    sketches = docs.select(
        text_key().alias("key"),
        (octet_length(sanitized_text()).cast("long") + _NODE_BYTES).alias("weight"),
        struct(
            isnull("doc_id").alias("unnamed"), "doc_id", row_key().alias("row")
        ).alias("first"),
        compute_sketch(sanitized_text()).alias("sketch"),
    )
    deduplicated = sketches.groupBy("key", "weight").agg(
        F.min("first").alias("first"), first("sketch").alias("sketch")
    )
    node_id = monotonically_increasing_id().alias("node")
    return materialize(
        deduplicated.select(node_id, "key", "weight", "first", "sketch.*")
    )


def _find_bucket_members(nodes: DataFrame, matcher: MinHashMatcher) -> DataFrame:
    """Return the ``node``, ``band``, ``bucket`` and bucket ``size`` for each member of a multi-node LSH bucket."""
    band_bytes = 2 * matcher.band_rows
    bands = nodes.filter("n_shingles > 0").withColumn(
        "band", explode(lit(list(range(matcher.bands))))
    )
    bucket_expr = f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})) AS bucket"
    members = bands.selectExpr("node", "band", bucket_expr)
    bucket_sizes = members.groupBy("bucket").agg(count("*").alias("size"))
    return materialize(
        members.join(materialize(bucket_sizes.filter("size > 1")), "bucket")
    )


def _assign_hubs(members: DataFrame) -> DataFrame:
    """Map each candidate ``node`` to its ``hub``. The duplicate with the most collisions is closest to the original."""
    collision_counts = members.groupBy("node").agg(F.sum("size").alias("company"))
    bucket_hubs = (
        members.join(collision_counts, "node")
        .groupBy("bucket")
        .agg(expr("max(struct(company, node)) AS best"))
    )
    return materialize(
        members.join(materialize(bucket_hubs), "bucket")
        .groupBy("node")
        .agg(expr("max(best).node AS hub"))
    )


def _assign_tiles(
    docs: DataFrame, nodes: DataFrame, hubs: DataFrame, tile_bytes: int
) -> DataFrame:
    """Return candidates with ``hub``, ``signature``, ``text`` and ``tile``. A node's family is the hub of its hub."""
    families = hubs.join(hubs.toDF("hub", "family"), "hub").join(nodes, "node")
    candidates = families.select(
        "node", "hub", "family", "weight", "signature", "first.row"
    )
    candidates, total_bytes = materialize_with_count(
        candidates, zeroifnull(F.sum("weight"))
    )
    small_family_bytes = tile_bytes // _SMALL_PART
    large_families = (
        candidates.groupBy("family")
        .agg(F.sum("weight").alias("bytes"))
        .filter(col("bytes") > small_family_bytes)
    )
    shared_tile = (
        f"pmod(xxhash64(family), {1 + total_bytes // (2 * small_family_bytes)})"
    )
    dedicated_tile = (
        f"xxhash64(family, pmod(xxhash64(node), ceil(bytes / {tile_bytes})))"
    )
    assignments = candidates.join(
        materialize(large_families), "family", "left"
    ).selectExpr(
        "row",
        "node",
        "hub",
        "signature",
        f"if(bytes IS NULL, {shared_tile}, {dedicated_tile}) AS tile",
    )
    texts = docs.select(row_key().alias("row"), sanitized_text().alias("text"))
    return materialize(
        texts.join(assignments, "row").dropDuplicates(["row"]).drop("row")
    )


def _links(guests: DataFrame, matcher: MinHashMatcher) -> DataFrame:
    """Compare the nodes of each (``low``, ``high``) tile pair and return the edges that pass exact verification."""

    def find_edges(group: pa.Table) -> pa.Table:
        nodes, tiles, components = (
            group[name].to_numpy() for name in ("node", "tile", "component")
        )
        sides = nodes if group["low"][0] == group["high"][0] else tiles
        signatures = binary_to_matrix(
            group["signature"].combine_chunks(), np.uint16, NUM_HASHES
        )
        matches = matcher.spanning_links(
            group["text"].combine_chunks(), signatures, sides, components
        )
        edges = np.array(list(matches), int).reshape(-1, 2)
        return pa.table({"source": nodes[edges[:, 0]], "target": nodes[edges[:, 1]]})

    return guests.groupBy("low", "high").applyInArrow(
        find_edges, "source long, target long"
    )


def _build_intra_tile_groups(tiled_nodes: DataFrame) -> DataFrame:
    """Assign each node to its own tile, and replicate each hub to every tile that contains one of its nodes."""
    assignments = tiled_nodes.selectExpr(
        "explode(array(node, hub)) AS node", "tile AS low"
    ).distinct()
    return (
        materialize(assignments)
        .join(tiled_nodes, "node")
        .selectExpr("*", "low AS high", "node AS component")
    )


def _find_unresolved_members(members: DataFrame) -> tuple[DataFrame, int]:
    """Return the members of buckets with unresolved pairs, and the maximum ``outside`` count of those buckets.

    Each row has its bucket's largest component as ``main``, and the node counts ``outside`` and ``inside`` it.
    """
    bucket_stats = (
        members.groupBy("bucket", "component")
        .agg(
            count("*").alias("nodes"),
            F.min("tile").alias("low"),
            F.max("tile").alias("high"),
        )
        .groupBy("bucket")
        .agg(
            max_by("component", "nodes").alias("main"),
            (F.sum("nodes") - F.max("nodes")).alias("outside"),
            F.max("nodes").alias("inside"),
            (F.min("low") < F.max("high")).alias("scattered"),
        )
    )
    bucket_stats, max_outside = materialize_with_count(
        bucket_stats.filter("outside > 0 AND scattered"), zeroifnull(F.max("outside"))
    )
    return members.join(bucket_stats, "bucket"), max_outside


def _split_oversized_buckets(
    members: DataFrame, tiled_nodes: DataFrame, matcher: MinHashMatcher
) -> DataFrame:
    """Return the unresolved ``members``, with each oversized bucket split into prefix-filter candidate groups."""
    members = materialize(members)
    oversized_members = members.filter(col("outside") > _CROWD)
    candidates = materialize(
        tiled_nodes.join(oversized_members, "node", "left_semi").select(
            "node", "component", "text"
        )
    )
    split_members = oversized_members.join(
        find_candidate_groups(candidates, matcher), "node"
    ).withColumn("bucket", xxhash64("bucket", "circle"))
    combined = members.filter(col("outside") <= _CROWD).unionByName(
        split_members.drop("circle")
    )
    return materialize(combined.select("bucket", "band", "node", "tile", "component"))


def _blocks(members: DataFrame, slice_nodes: int) -> DataFrame:
    """Pair each slice outside a bucket's main component (``left``) with itself and every later slice (``right``)."""
    members = members.withColumns(
        {name: ceil(col(name) / slice_nodes) for name in ("outside", "inside")}
    )
    slice_id = expr(
        "if(component = main, outside + pmod(hash(node), inside), pmod(hash(node), outside))"
    )
    grouped = members.groupBy(
        "bucket", "band", slice_id.alias("slice"), "outside", "inside"
    )
    right_slices = grouped.agg(
        collect_list(struct("node", "tile", "component", "signature")).alias("right")
    )
    left_slices = right_slices.filter("slice < outside").selectExpr(
        "bucket",
        "right AS left",
        "explode(sequence(slice, outside + inside - 1)) AS slice",
    )
    return left_slices.join(right_slices, ["bucket", "slice"]).select(
        "band", "left", "right"
    )


def _build_cross_tile_groups(
    blocks: DataFrame, tiled_nodes: DataFrame, matcher: MinHashMatcher
) -> DataFrame:
    """Pair each node with every other tile (``host``) in which it has a candidate match that survives pruning."""

    def prune_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            assignments = set()
            for band, left, right in zip(*batch.columns):
                *id_columns, signatures = pa.concat_arrays(
                    [left.values, right.values]
                ).flatten()
                nodes, tiles, components = map(np.asarray, id_columns)
                signatures = binary_to_matrix(signatures, np.uint16, NUM_HASHES)
                earlier_buckets = matcher.buckets(signatures)[:, : band.as_py()]
                is_right = np.arange(len(nodes)) >= len(left)
                for row in range(len(left)):
                    candidates = np.flatnonzero(
                        is_right
                        & (tiles != tiles[row])
                        & (components != components[row])
                    )
                    candidates = candidates[
                        (earlier_buckets[candidates] != earlier_buckets[row]).all(
                            axis=1
                        )
                    ]
                    candidates = matcher.plausible(
                        signatures[row], signatures, candidates
                    )
                    assignments.update(
                        product(nodes[candidates].tolist(), [int(tiles[row])])
                    )
                    assignments.update(
                        product([int(nodes[row])], tiles[candidates].tolist())
                    )
            if assignments:
                yield pa.record_batch(list(zip(*assignments)), names=["node", "host"])

    assignments = blocks.mapInArrow(prune_candidates, "node long, host long").distinct()
    return assignments.join(tiled_nodes, "node").selectExpr(
        "*", "least(tile, host) AS low", "greatest(tile, host) AS high"
    )


def _assign_representatives(
    docs: DataFrame, matcher: MinHashMatcher, tile_bytes: int
) -> DataFrame:
    """Return the nodes, each with the first row of its connected component as its representative (``leader``)."""
    nodes = _build_nodes(docs, matcher)
    members = _find_bucket_members(nodes, matcher)
    tiled_nodes = _assign_tiles(docs, nodes, _assign_hubs(members), tile_bytes)
    components = connected_components(
        _links(_build_intra_tile_groups(tiled_nodes), matcher)
    )

    labelled_nodes = tiled_nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    members, max_outside = _find_unresolved_members(
        members.join(labelled_nodes.select("node", "tile", "component"), "node")
    )
    if max_outside > _CROWD:
        members, max_outside = _find_unresolved_members(
            _split_oversized_buckets(members, labelled_nodes, matcher)
        )
    if max_outside:
        blocks = _blocks(
            members.join(tiled_nodes.select("node", "signature"), "node"),
            tile_bytes // _NODE_BYTES,
        )
        cross_tile_groups = _build_cross_tile_groups(blocks, labelled_nodes, matcher)
        components = connected_components(
            _links(cross_tile_groups, matcher).union(components)
        )

    representatives = (
        components.join(nodes, "node")
        .groupBy("component")
        .agg(F.min("first").alias("leader"))
    )
    node_representatives = components.join(materialize(representatives), "component")
    return nodes.join(node_representatives, "node", "left").withColumn(
        "leader", coalesce("leader", "first")
    )


def group_near_duplicates(
    docs: DataFrame,
    matcher: MinHashMatcher | None = None,
    tile_bytes: int = _TILE_BYTES,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest id among transitively similar texts) and ``kept``.

    Texts are compared by their sets of word shingles, with A-Z lowercased; a text shorter than a shingle counts as
    one. The default ``matcher`` uses five-word shingles and a similarity threshold of 0.8. Each task holds two tiles
    of about ``tile_bytes``.

    A null or blank text has no shingles and forms its own component. Rows are matched by text even if ids repeat, so
    duplicate rows get identical results. A null id sorts last, and is ``kept`` only if its component has no other id.
    A very long text is compared in full, even if it exceeds the tile size. Empty input returns no rows.
    """
    nodes = _assign_representatives(
        deduplicate_hot_keys(docs.select("doc_id", "text"), tile_bytes),
        matcher or MinHashMatcher(),
        tile_bytes,
    )
    return (
        join_results(
            docs,
            text_key(),
            nodes.selectExpr("key", "n_shingles", "leader.doc_id AS component_id"),
        )
        .withColumn("component_id", expr("if(n_shingles = 0, doc_id, component_id)"))
        .withColumn("kept", expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame,
    matcher: MinHashMatcher | None = None,
    tile_bytes: int = _TILE_BYTES,
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`group_near_duplicates` group, preserving the input columns.

    Exactly one row is kept even if that id is null or duplicated. Texts without words are kept once per id.
    """
    aliased_columns, restored_columns = alias_passthrough_columns(docs, [])
    rows = deduplicate_hot_keys(
        docs.select("doc_id", "text", *aliased_columns), tile_bytes
    )
    representatives = _assign_representatives(
        rows, matcher or MinHashMatcher(), tile_bytes
    ).filter("leader = first")
    keyed_rows = rows.withColumns(
        {"row": row_key(), "has_words": sanitized_text().rlike(r"[^\x20\x09-\x0D]")}
    )
    keyed_rows = keyed_rows.drop("doc_id", "text")
    flagged_rows = keyed_rows.join(
        representatives.selectExpr("leader.row", "true AS leads"), "row", "left"
    )
    return (
        flagged_rows.filter("leads OR NOT has_words")
        .dropDuplicates(["row"])
        .select(*restored_columns)
    )
