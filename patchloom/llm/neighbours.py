"""Approximate Euclidean nearest-neighbour search over balanced posting lists, based on SPANN (Chen et al., 2021).

Each vector is assigned to the posting list of its nearest centroid, and boundary vectors are replicated to a few more.
A query traverses the centroid graph and reads only the lists whose centroid is within a distance ratio of the nearest
one. The index build calibrates that ratio: it measures recall against brute force and picks the smallest ratio that
meets the target.

Posting lists are concatenated and split into equal-sized *shards*. Each task holds one shard, and a long list spans
several. When a vector has many duplicates, a search reads only the few that can win the tie-break.
"""

import logging
import math
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    exists,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    xxhash64,
    zeroifnull,
)

from patchloom.llm.centroids import CentroidGraph, fit_balanced_centroids
from patchloom.llm.documents import share
from patchloom.llm.vectors import to_padded_matrix, filter_finite_embeddings
from patchloom.operators.ranking import top_n_per_group
from patchloom.sources import files
from patchloom.sources.scratch import materialize, materialize_with_count, create_table

logger = logging.getLogger(__name__)

# Limits on the centroid training sample: maximum rows, maximum total vector elements, and minimum rows per centroid.
SAMPLE_ROWS = 32_768
SAMPLE_NUMBERS = 1 << 22
_SAMPLE_PER_LIST = 4
# Number of indexed vectors used as queries to measure recall against a full scan.
NUM_CALIBRATION_QUERIES = 256
_PRUNING_RATIOS = [*(1 + 0.005 * 1.1**step for step in range(80)), math.inf]
_MIN_LISTS = 8
# Conservative bound on the rounding error of distances computed from inner products, relative to the squared norms.
_TOLERANCE = 1e-11
_HIT_SCHEMA = "query_id long, vec_id long, lot long, score double"
_COMPLETE_MARKER = "_COMPLETE"


class PostingIndex(NamedTuple):
    """An inverted index of vectors.

    Attributes:
        graph: The centroid graph.
        postings: The materialized table of every ``vec_id`` and ``vector``, with its ``lists`` and row id ``lot``.
        sizes: The number of vectors in each posting list.
        homes: The number of vectors in each posting list for which it is the primary (nearest) list.
        ratio: The maximum distance from a query to a searched centroid, as a multiple of that to its nearest one.
        recall: The recall measured on the calibration queries at this ratio.
    """

    graph: CentroidGraph
    postings: DataFrame
    sizes: np.ndarray
    homes: np.ndarray
    ratio: float = math.inf
    recall: float = 1.0


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` as ``vector``, dropping null ids and null, zero or non-finite vectors."""
    valid_embeddings = filter_finite_embeddings(embeddings).filter(
        exists("embedding", lambda x: x != 0)
    )
    return valid_embeddings.withColumnRenamed("embedding", "vector")


def _to_point_matrix(rows: pa.Table | pa.RecordBatch, min_width: int = 0) -> np.ndarray:
    return to_padded_matrix(rows["vector"], min_width).astype(float)


def _select_posting_lists(
    graph: CentroidGraph,
    primary_counts: np.ndarray,
    point: np.ndarray,
    ratio: float,
    k: int,
) -> np.ndarray:
    """Select the lists within the ratio, adding more until they must contain ``k`` vectors other than the query."""
    min_lists = _MIN_LISTS
    while primary_counts[
        list_ids := graph.select(point, ratio, min_lists)
    ].sum() <= k and len(list_ids) < len(primary_counts):
        min_lists = 2 * len(list_ids)
    return list_ids


def _search_block(
    block: pa.Table | pa.RecordBatch,
    queries: pa.Table,
    candidate_rows: Iterable[np.ndarray],
    k: int,
) -> pa.Table:
    """Return each query's ``k`` nearest neighbours among its candidate rows in the block.

    Inner products prune most rows. Exact distances for the rest are then summed sequentially, term by term.
    """
    query_points = _to_point_matrix(queries)
    points = _to_point_matrix(block, query_points.shape[1])
    query_points = np.pad(
        query_points, [(0, 0), (0, points.shape[1] - query_points.shape[1])]
    )
    vec_ids = block["vec_id"].to_numpy()
    hits = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    with np.errstate(over="ignore", invalid="ignore"):
        squared_norms = np.square(points).sum(axis=1)
        for query_id, query, rows in zip(
            queries["vec_id"].to_numpy(), query_points, candidate_rows
        ):
            rows = rows[vec_ids[rows] != query_id]
            if len(rows) > k:
                # Gathering rows costs more than multiplying them, so multiply the whole block when many are needed.
                dot_products = (
                    (points @ query)[rows]
                    if 4 * len(rows) > len(points)
                    else points[rows] @ query
                )
                approx_scores, error_bounds = squared_norms[
                    rows
                ] - 2 * dot_products, _TOLERANCE * (squared_norms[rows] + query @ query)
                rows = rows[
                    ~(
                        approx_scores - error_bounds
                        > np.partition(approx_scores + error_bounds, k - 1)[k - 1]
                    )
                ]
            distances = np.sqrt(np.square(points[rows] - query).cumsum(axis=1)[:, -1])
            top_k = np.lexsort((vec_ids[rows], distances))[:k]
            hits.append((np.full(len(top_k), query_id), rows[top_k], distances[top_k]))
    query_ids, rows, scores = map(np.concatenate, zip(*hits))
    return pa.table(
        {
            "query_id": query_ids,
            "vec_id": vec_ids[rows],
            "lot": block["lot"].take(rows),
            "score": scores,
        }
    )


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(hits, ["query_id"], ["score", "vec_id"], k, "rank")


def _calibrate_index(index: PostingIndex, k: int, target_recall: float) -> PostingIndex:
    """Return the index with the smallest ratio at which the calibration queries reach ``target_recall``."""
    graph, postings, _, primary_counts, *_ = index
    queries = (
        postings.select("vec_id", "vector")
        .orderBy(xxhash64(lit("probe"), "vec_id"))
        .limit(NUM_CALIBRATION_QUERIES)
        .toArrow()
    )

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _search_block(
                batch, queries, [np.arange(len(batch))] * len(queries), k
            ).to_batches()

    exact_neighbours = _rank_hits(
        postings.drop("lists").mapInArrow(search_brute_force, _HIT_SCHEMA), k
    )
    ground_truth = {}
    for query_id, list_ids in (
        postings.join(broadcast(exact_neighbours), "lot")
        .select("query_id", "lists")
        .collect()
    ):
        ground_truth.setdefault(query_id, []).append(list_ids)

    @cache
    def measure_recall(ratio: float) -> float:
        found = []
        for query_id, point in zip(
            queries["vec_id"].to_pylist(), _to_point_matrix(queries)
        ):
            selected_lists = set(
                _select_posting_lists(graph, primary_counts, point, ratio, k).tolist()
            )
            found += [
                not selected_lists.isdisjoint(list_ids)
                for list_ids in ground_truth.get(query_id, [])
            ]
        return sum(found) / len(found) if found else 1.0

    ratio = _PRUNING_RATIOS[
        bisect_left(
            _PRUNING_RATIOS,
            target_recall,
            hi=len(_PRUNING_RATIOS) - 1,
            key=measure_recall,
        )
    ]
    logger.info(
        "%d lists; a distance ratio of %.3f gives a recall of %.3f",
        len(primary_counts),
        ratio,
        measure_recall(ratio),
    )
    return index._replace(ratio=ratio, recall=measure_recall(ratio))


def _build_postings(
    graph: CentroidGraph,
    vectors: DataFrame,
    max_replicas: int,
    boundary_ratio: float,
    first_row_id: int = 0,
) -> PostingIndex:
    """Assign the vectors to the graph's posting lists and return an uncalibrated index."""
    broadcast_graph = share(vectors, graph)

    @arrow_udf("array<int>")
    def assign_lists(values: pa.Array) -> pa.Array:
        list_ids, is_assigned = broadcast_graph.value.assign(
            to_padded_matrix(values).astype(float), max_replicas, boundary_ratio
        )
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(is_assigned.sum(axis=1))),
            list_ids[is_assigned].astype(np.int32),
        )

    row_id = (monotonically_increasing_id() + first_row_id).alias("lot")
    return _index_with_list_stats(
        graph,
        materialize(
            vectors.select(
                "vec_id", "vector", row_id, assign_lists("vector").alias("lists")
            )
        ),
    )


def _index_with_list_stats(graph: CentroidGraph, postings: DataFrame) -> PostingIndex:
    sizes, primary_counts = np.zeros((2, len(graph.centroids)), np.int64)
    members_by_list = postings.select(
        posexplode("lists").alias("copy", "list")
    ).groupBy("list")
    for list_id, size, primary_count in members_by_list.agg(
        count("*"), count_if(col("copy") == 0)
    ).collect():
        sizes[list_id], primary_counts[list_id] = size, primary_count
    return PostingIndex(graph, postings, sizes, primary_counts)


def build_index(
    vectors: DataFrame,
    k: int = 10,
    recall: float = 0.96,
    list_rows: int = 64,
    max_replicas: int = 4,
    boundary_ratio: float = 1.1,
) -> PostingIndex:
    """Index the output of :func:`filter_valid_vectors`, targeting the given ``recall`` of the ``k`` nearest.

    One posting list is created per ``list_rows`` vectors, up to the limit that the ``SAMPLE_ROWS`` sample supports;
    beyond that, lists get longer. A vector is assigned to at most ``max_replicas`` lists: those whose centroid is
    within ``boundary_ratio`` times the distance to its nearest one. Only the sample, the calibration queries and
    per-list counts are collected to the driver.
    """
    num_vectors, dimensions = vectors.agg(count("*"), F.max(F.size("vector"))).first()
    sample_rows = max(1, min(SAMPLE_ROWS, SAMPLE_NUMBERS // (dimensions or 1)))
    # Downsample first so that each task does not send a full-sized sample of its own.
    downsampled = vectors.filter(
        pmod(xxhash64("vec_id", "vector"), lit(max(1, num_vectors))) < 2 * sample_rows
    )
    sample = _to_point_matrix(
        downsampled.orderBy(F.hash("vec_id", "vector")).limit(sample_rows).toArrow()
    )
    centroids = fit_balanced_centroids(
        sample, min(math.ceil(num_vectors / list_rows), sample_rows // _SAMPLE_PER_LIST)
    )
    return _calibrate_index(
        _build_postings(
            CentroidGraph(centroids), vectors, max_replicas, boundary_ratio
        ),
        k,
        recall,
    )


def extend_index(
    index: PostingIndex,
    vectors: DataFrame,
    k: int = 10,
    recall: float = 0.96,
    max_replicas: int = 4,
    boundary_ratio: float = 1.1,
) -> PostingIndex:
    """Append rows from :func:`filter_valid_vectors` to the existing lists, assigning them as in :func:`build_index`.

    Existing postings are not rewritten. The ratio is recalibrated over all rows, so distribution drift increases search
    cost without reducing recall; rebuild the index once ``sizes`` become skewed. Existing ids are not deduplicated.
    """
    first_row_id = index.postings.agg(zeroifnull(F.max("lot") + 1)).first()[0]
    graph, postings, sizes, primary_counts, *_ = _build_postings(
        index.graph, vectors, max_replicas, boundary_ratio, first_row_id
    )
    merged_index = PostingIndex(
        graph,
        index.postings.unionByName(postings),
        index.sizes + sizes,
        index.homes + primary_counts,
    )
    return _calibrate_index(merged_index, k, recall)


def save_index(index: PostingIndex, folder: str) -> None:
    """Write the index as ``postings`` and ``lists`` tables in ``folder``, which must not already contain an index."""
    spark = index.postings.sparkSession
    columns = [
        np.arange(len(index.sizes)),
        list(index.graph.centroids),
        index.sizes,
        index.homes,
    ]
    lists = spark.createDataFrame(
        pa.table(columns, ["list", "centroid", "size", "homes"])
    )
    create_table(index.postings, f"{folder}/postings")
    create_table(
        lists.withColumns({"ratio": lit(index.ratio), "recall": lit(index.recall)}),
        f"{folder}/lists",
    )
    files.touch(spark, f"{folder}/{_COMPLETE_MARKER}")


def open_index(spark: SparkSession, folder: str) -> PostingIndex:
    """Load an index written by :func:`save_index`. Raises ``FileNotFoundError`` if the write did not complete."""
    if not files.exists(spark, f"{folder}/{_COMPLETE_MARKER}"):
        raise FileNotFoundError(f"{folder} holds no complete index")
    postings, lists = (
        spark.read.parquet(f"{files.escape_glob(folder)}/{name}")
        for name in ("postings", "lists")
    )
    lists = lists.toArrow().sort_by("list")
    counts = (lists[name].to_numpy() for name in ("size", "homes"))
    calibration = (lists[name][0].as_py() for name in ("ratio", "recall"))
    return PostingIndex(
        CentroidGraph(to_padded_matrix(lists["centroid"])),
        postings,
        *counts,
        *calibration,
    )


def _prune_duplicate_vectors(index: PostingIndex, k: int) -> PostingIndex:
    """Return the index without the duplicate vectors that cannot be in any query's top ``k``.

    Ties are broken by the smaller id, and a query excludes only one id. So after limiting each id to ``k`` rows, the
    first ``2 * k`` rows of a vector cover every result. Identical vectors are in the same lists, so a query that reads
    one reads them all. A count over hashes alone finds the vectors with more rows, and only those are shuffled.
    """
    hashed_postings = index.postings.withColumn("hash", xxhash64("vector"))
    hot_keys, num_hot_keys = materialize_with_count(
        hashed_postings.groupBy("hash").count().filter(col("count") > 2 * k), count("*")
    )
    if not num_hot_keys:
        return index
    hot_rows, other_rows = (
        hashed_postings.join(hot_keys, "hash", how)
        for how in ("left_semi", "left_anti")
    )
    for group_keys, order_by, max_rows in (
        (["vec_id"], ["lot"], k),
        ([], ["vec_id", "lot"], 2 * k),
    ):
        hot_rows = top_n_per_group(
            hot_rows, ["hash", *group_keys, "vector"], order_by, max_rows, "place"
        ).drop("place")
    return _index_with_list_stats(
        index.graph, materialize(other_rows.union(hot_rows).drop("hash"))
    )._replace(ratio=index.ratio)


def _explode_by_shard(
    batch: pa.RecordBatch, rows: np.ndarray, shards: np.ndarray, list_ids: np.ndarray
) -> pa.RecordBatch:
    """Emit each of the ``rows`` once per assigned shard, with its ``lists`` in that shard."""
    assignments = pa.table(
        {"row": rows, "shard": shards, "lists": list_ids.astype(np.int32)}
    )
    grouped = assignments.group_by(["row", "shard"], use_threads=False).aggregate(
        [("lists", "list")]
    )
    row_indices, shard_ids, shard_lists = (
        grouped[name].combine_chunks() for name in ("row", "shard", "lists_list")
    )
    return (
        batch.take(row_indices)
        .append_column("shard", shard_ids)
        .append_column("lists", shard_lists)
    )


def _distribute_to_shards(
    df: DataFrame,
    assign_shards: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
) -> DataFrame:
    """Map ``df`` with ``assign_shards``, which must yield batches produced by :func:`_explode_by_shard`."""
    schema_template = df.drop("lists").selectExpr(
        "*", "bigint(NULL) AS shard", "array(int(NULL)) AS lists"
    )
    return df.mapInArrow(assign_shards, schema_template.schema)


def find_nearest_neighbours(
    index: PostingIndex, queries: DataFrame, k: int = 10, shard_rows: int = 16_384
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score`` (the distance).

    ``queries`` come from :func:`filter_valid_vectors`. Distances are exact, in double precision; only posting list
    selection is approximate. Each task holds about ``shard_rows`` postings and at most about as many queries.

    Ties are broken by the smaller id, and a query never matches its own id. If there are fewer than ``k`` other
    vectors, all are returned. Shorter vectors are zero-padded. Every row is a candidate, including duplicates, and
    queries with the same id share one ranking. Other columns are ignored. An empty index or query set returns no rows.
    """
    graph, postings, sizes, primary_counts, ratio, _ = _prune_duplicate_vectors(
        index, k
    )
    broadcast_graph = share(queries, graph)
    list_offsets = np.cumsum(sizes) - sizes

    def shard_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pc.list_parent_indices(batch["lists"]).to_numpy()
            list_ids = batch["lists"].flatten().to_numpy()
            positions = (
                list_offsets[list_ids]
                + batch["draw"].to_numpy()[rows] % sizes[list_ids]
            )
            yield _explode_by_shard(
                batch.drop_columns("lists"), rows, positions // shard_rows, list_ids
            )

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, point in enumerate(_to_point_matrix(batch)):
                list_ids = _select_posting_lists(
                    broadcast_graph.value, primary_counts, point, ratio, k
                )
                list_ids = list_ids[sizes[list_ids] > 0]
                first_shards = list_offsets[list_ids] // shard_rows
                shard_counts = (
                    (list_offsets[list_ids] + sizes[list_ids] - 1) // shard_rows
                    - first_shards
                    + 1
                )
                shards = np.repeat(
                    first_shards + shard_counts - np.cumsum(shard_counts), shard_counts
                ) + np.arange(shard_counts.sum())
                yield _explode_by_shard(
                    batch,
                    np.full(len(shards), row),
                    shards,
                    np.repeat(list_ids, shard_counts),
                )

    def search_shard(shard: pa.Table, shard_queries: pa.Table) -> pa.Table:
        memberships = shard["lists"].combine_chunks()
        rows = pc.list_parent_indices(memberships).to_numpy()
        list_ids = memberships.flatten().to_numpy()
        candidate_rows = (
            rows[np.isin(list_ids, query_lists.values.to_numpy(), kind="table")]
            for query_lists in shard_queries["lists"]
        )
        return _search_block(
            shard,
            shard_queries,
            (indices[np.diff(indices, prepend=-1) > 0] for indices in candidate_rows),
            k,
        )

    routed_queries = materialize(
        _distribute_to_shards(
            queries.select("vec_id", "vector").distinct(), route_queries
        )
    )
    salt_counts = materialize(
        routed_queries.groupBy("shard").agg(
            ceil(count("*") / shard_rows).alias("groups")
        )
    )
    routed_queries = routed_queries.join(salt_counts, "shard").selectExpr(
        *routed_queries.columns, "pmod(xxhash64(vec_id, vector), groups) AS group"
    )
    shards = _distribute_to_shards(
        postings.withColumn("draw", xxhash64("lot")), shard_postings
    ).join(salt_counts, "shard")
    shards = shards.withColumn("group", expr("explode(sequence(0L, groups - 1))")).drop(
        "groups", "draw"
    )
    hits = (
        shards.groupBy("shard", "group")
        .cogroup(routed_queries.groupBy("shard", "group"))
        .applyInArrow(search_shard, _HIT_SCHEMA)
    )
    return _rank_hits(hits.distinct(), k).select("query_id", "rank", "vec_id", "score")
