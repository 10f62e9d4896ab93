"""Exact top-k inner-product search that prunes candidates using a table of pivot distances.

By the triangle inequality, the distance between a query and a candidate is at least the largest difference between
their distances to any pivot. Combined with both norms, this lower bound gives an upper bound on their inner product.
Applying the same bound to the distance ranges of a whole cell of candidates avoids routing the query to that cell.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    format_string,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    raise_error,
    sequence,
    when,
    xxhash64,
)

from patchloom.llm.vectors import to_padded_matrix, filter_finite_embeddings
from patchloom.operators.ranking import top_n_per_group
from patchloom.sources.scratch import materialize

_PIVOT_SAMPLE_SIZE = 1024
# A more distant pivot would leave too little precision to distinguish typical vectors.
_MAX_PIVOT_DISTANCE = 2**31
# Relative tolerance used to relax the bounds; well above float32 rounding error.
_BOUND_TOLERANCE = 1e-5
# Per dtype, the product of norms below which every partial sum of an integer inner product is exact.
_EXACT_INTEGER_LIMITS = {np.float32: 2**23, np.float64: 2**52, np.int64: 2**62}
# Scores are clamped to this magnitude, which is far enough outside the long range to still detect overflow.
_MAX_ABS_SCORE = 2**64
_INITIAL_BATCH_SIZE = 32
_NO_THRESHOLD = -np.inf
_HITS_SCHEMA = "query_id long, vec_id long, score decimal(20, 0)"


def quantize(embeddings_df: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` to an integer ``vector`` of ``floor(scale * x)``, returned with its ``vec_id``.

    Drops rows with a null id or vector, or with a null or non-finite component. The integers are stored as doubles,
    which represent them exactly at any magnitude. Raises an error if a scaled component overflows a double.
    """
    overflow_error = "raise_error('a scaled component is beyond the range of a double')"
    floor_expr = f"CASE WHEN abs(x) < 1e18 THEN double(floor(x)) WHEN abs(x) < double('inf') THEN x ELSE {overflow_error} END"
    vector_expr = (
        f"transform(transform(embedding, x -> double(x) * {scale}), x -> {floor_expr})"
    )
    return filter_finite_embeddings(embeddings_df).selectExpr(
        "vec_id", f"{vector_expr} AS vector"
    )


def _choose_pivots(vectors_df: DataFrame, max_pivots: int) -> np.ndarray:
    """Select pivots from a bounded sample by farthest-first traversal, starting at the origin."""
    sample_df = vectors_df.orderBy(xxhash64("vec_id", "vector")).limit(
        _PIVOT_SAMPLE_SIZE
    )
    points = to_padded_matrix(sample_df.toArrow()["vector"])
    points = points[np.abs(points).max(axis=1, initial=0) < _MAX_PIVOT_DISTANCE]
    pivots = [np.zeros(points.shape[1])]
    min_distances = np.linalg.norm(points, axis=1)
    while len(pivots) < max_pivots and min_distances.any():
        pivots.append(points[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - pivots[-1], axis=1)
        )
    return np.stack(pivots)


def _build_pivot_table(vectors_df: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Materialize the vectors with their pivot ``distances`` and the index of the nearest pivot as ``cell``.

    Each row gets a salt, ``lot``, that differs even between duplicate rows. Materializing keeps it stable on retries.
    """

    @arrow_udf("array<double>")
    def compute_distances(vectors: pa.Array) -> pa.Array:
        points = to_padded_matrix(vectors, pivots.shape[1])
        padded_pivots = np.pad(pivots, [(0, 0), (0, points.shape[1] - pivots.shape[1])])
        distances = np.stack(
            [np.linalg.norm(points - pivot, axis=1) for pivot in padded_pivots], axis=1
        )
        return pa.ListArray.from_arrays(
            np.arange(0, distances.size + 1, len(pivots)), distances.ravel()
        )

    distances_df = vectors_df.select(
        "vec_id", "vector", compute_distances("vector").alias("distances")
    )
    cell = expr("int(array_position(distances, array_min(distances))) - 1")
    return materialize(
        distances_df.withColumns(
            {"cell": cell, "lot": xxhash64(monotonically_increasing_id())}
        )
    )


def _score_upper_bounds(
    squared_norm_sums: np.ndarray, min_distances: np.ndarray, distance_scale: np.ndarray
) -> np.ndarray:
    """Return upper bounds on the inner products of vector pairs that are at least ``min_distances`` apart."""
    upper_bounds = (
        squared_norm_sums * (1 + _BOUND_TOLERANCE)
        - np.maximum(0, min_distances - _BOUND_TOLERANCE * distance_scale) ** 2
    ) / 2
    return np.where(np.isfinite(upper_bounds), upper_bounds, np.inf)


class CellStats(NamedTuple):
    """Per-cell candidate count and minimum and maximum distance to each pivot. The first pivot is the origin."""

    sizes: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def within_reach(self, distances: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return a mask of the cells that could meet each query's score threshold, given its pivot ``distances``."""
        cell_mask = np.zeros((len(distances), len(self.sizes)), bool)
        for cell in np.flatnonzero(self.sizes):
            lows, highs = self.lows[cell], self.highs[cell]
            min_distances = np.maximum(lows - distances, distances - highs).max(axis=1)
            squared_norm_sums = highs[0] ** 2 + distances[:, 0] ** 2
            cell_mask[:, cell] = (
                _score_upper_bounds(
                    squared_norm_sums,
                    min_distances,
                    highs.max() + distances.max(axis=1),
                )
                >= thresholds
            )
        return cell_mask


def _compute_cell_stats(pivot_table_df: DataFrame, pivots: int) -> CellStats:
    cell_stats = CellStats(
        np.zeros(pivots, np.int64),
        np.zeros((pivots, pivots)),
        np.zeros((pivots, pivots)),
    )
    by_pivot = pivot_table_df.select(
        "cell", posexplode("distances").alias("pivot", "distance")
    ).groupBy("cell", "pivot")
    for cell, pivot, size, low, high in by_pivot.agg(
        count("*"), F.min("distance"), F.max("distance")
    ).collect():
        (
            cell_stats.sizes[cell],
            cell_stats.lows[cell, pivot],
            cell_stats.highs[cell, pivot],
        ) = (size, low, high)
    return cell_stats


def _route_queries_to_cells(queries_df: DataFrame, cell_stats: CellStats) -> DataFrame:
    """Explode each query into one row per ``cell`` that is not pruned by its score threshold (``floor``)."""

    @arrow_udf("array<int>")
    def find_candidate_cells(distances: pa.Array, thresholds: pa.Array) -> pa.Array:
        cell_mask = cell_stats.within_reach(
            to_padded_matrix(distances), thresholds.fill_null(_NO_THRESHOLD).to_numpy()
        )
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(cell_mask.sum(axis=1))),
            cell_mask.nonzero()[1].astype(np.int32),
        )

    routed_df = materialize(
        queries_df.withColumn("cell", find_candidate_cells("distances", "floor"))
    )
    return routed_df.withColumn("cell", explode("cell"))


def _count_rows_per_cell(df: DataFrame, pivots: int) -> np.ndarray:
    counts = dict(df.groupBy("cell").count().collect())
    return np.array([counts.get(cell, 0) for cell in range(pivots)])


def _lookup_by_cell(values: np.ndarray) -> Column:
    return lit(values.astype(int).tolist())[col("cell")]


def _to_float32(distances: np.ndarray) -> np.ndarray:
    """Cast distances to float32. Clamping out-of-range values is safe because it only shrinks their differences."""
    return np.ascontiguousarray(np.minimum(distances, 1e38), np.float32)


def _clamped_inner_product(left: np.ndarray, right: np.ndarray) -> int:
    return max(
        -_MAX_ABS_SCORE,
        min(sum(int(x) * int(y) for x, y in zip(left, right)), _MAX_ABS_SCORE),
    )


class PivotBlock:
    """A block of candidates and their pivot distances. Scores are computed in the fastest dtype that is exact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self._ids = ids
        self._vectors = {
            dtype: vectors.astype(dtype, copy=False) for dtype in _EXACT_INTEGER_LIMITS
        }
        self._squares = np.square(vectors, dtype=float).sum(axis=1)
        self._lengths = np.sqrt(self._squares).clip(1)
        self._distances = _to_float32(distances.T)
        self._extents = distances.max(axis=1)

    def _scores(
        self, batch: np.ndarray, query: np.ndarray, query_norm: float
    ) -> np.ndarray:
        """Compute exact scores, falling back to Python integers only where partial sums could overflow a long."""
        norm_products = self._lengths[batch] * query_norm
        max_norm_product = norm_products.max()
        dtype = next(
            (
                dtype
                for dtype, limit in _EXACT_INTEGER_LIMITS.items()
                if max_norm_product < limit
            ),
            None,
        )
        if dtype:
            return (
                self._vectors[dtype].take(batch, axis=0) @ query.astype(dtype)
            ).astype(np.int64)
        scores = np.empty(len(batch), object)
        may_overflow = norm_products >= _EXACT_INTEGER_LIMITS[np.int64]
        scores[may_overflow] = [
            _clamped_inner_product(vector, query)
            for vector in self._vectors[np.float64][batch[may_overflow]]
        ]
        if not may_overflow.all():
            scores[~may_overflow] = self._scores(
                batch[~may_overflow], query, query_norm
            ).tolist()
        return scores

    def search(
        self,
        query_id: int,
        query: np.ndarray,
        distances: np.ndarray,
        k: int,
        threshold: float = _NO_THRESHOLD,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and scores of the top ``k`` hits that meet ``threshold``, and the number of scores computed.

        Candidates are scored in descending order of upper bound, until none of the rest can even tie the k-th score.
        """
        squared_norm = np.square(query, dtype=float).sum()
        differences = self._distances - _to_float32(distances[:, None])
        min_distances = np.abs(differences, out=differences).max(axis=0).astype(float)
        upper_bounds = _score_upper_bounds(
            self._squares + squared_norm, min_distances, self._extents + distances.max()
        )
        pending = np.flatnonzero((upper_bounds >= threshold) & (self._ids != query_id))
        pending = pending[np.argsort(-upper_bounds[pending])]
        query = query[: self._vectors[np.float64].shape[1]]
        query_norm = max(1, np.sqrt(squared_norm))
        ids = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        num_scored = 0
        while len(pending):
            batch = pending[: _INITIAL_BATCH_SIZE + 2 * num_scored]
            pending = pending[len(batch) :]
            num_scored = num_scored + len(batch)
            batch_scores = self._scores(batch, query, query_norm)
            if (meets_threshold := batch_scores.astype(float) >= threshold).any():
                ids = np.append(ids, self._ids[batch[meets_threshold]])
                scores = np.append(scores, batch_scores[meets_threshold])
                top_k = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[top_k], scores[top_k]
                if len(top_k) == k:
                    threshold = float(scores[-1])
                    pending = pending[upper_bounds[pending] >= threshold]
        return ids, scores, num_scored


def _search_blocks(
    candidates_df: DataFrame, queries_df: DataFrame, groups_per_cell: np.ndarray, k: int
) -> DataFrame:
    """Search each query's assigned ``block``, replicating the block once per query group of its cell."""

    def search_block(block: pa.Table, query_group: pa.Table) -> pa.Table:
        hits = []
        if len(block) and len(query_group):
            vectors = to_padded_matrix(block["vector"])
            thresholds = query_group["floor"].fill_null(_NO_THRESHOLD).to_numpy()
            query_arrays = (
                to_padded_matrix(query_group["vector"], vectors.shape[1]),
                to_padded_matrix(query_group["distances"]),
                thresholds,
            )
            with np.errstate(over="ignore", invalid="ignore"):
                index = PivotBlock(
                    block["vec_id"].to_numpy(),
                    vectors,
                    to_padded_matrix(block["distances"]),
                )
                for query_id, query, distances, threshold in zip(
                    query_group["vec_id"].to_pylist(), *query_arrays
                ):
                    ids, scores, _ = index.search(
                        query_id, query, distances, k, threshold
                    )
                    hits += [
                        (query_id, *hit) for hit in zip(ids.tolist(), scores.tolist())
                    ]
        hit_type = pa.struct(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.decimal128(20)}
        )
        return pa.Table.from_struct_array(pa.array(hits, hit_type))

    num_groups = _lookup_by_cell(groups_per_cell)
    replicated_df = candidates_df.filter(num_groups > 0).withColumn(
        "group", explode(sequence(lit(0), num_groups - 1))
    )
    salted_queries_df = queries_df.withColumn("group", pmod(F.hash("lot"), num_groups))
    return (
        replicated_df.groupBy("block", "group")
        .cogroup(salted_queries_df.groupBy("block", "group"))
        .applyInArrow(search_block, _HITS_SCHEMA)
    )


def top_inner_products(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int = 5,
    pivots: int = 32,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs must come from :func:`quantize`. Candidates are partitioned into blocks by nearest pivot, and each
    task holds about ``block_rows`` candidates and as many queries. A query first searches its home block, one of the
    blocks of its nearest pivot. The k-th score found there becomes the threshold for searching the other blocks, in
    cells that could meet it. Pivots are chosen from a 1,024-row sample and affect performance but not the result.

    Ties are broken by the smaller id, and a query never matches its own id. Shorter vectors are zero-padded.
    Duplicate rows count as separate candidates, and queries with the same id share one ranking. Vectors of any
    magnitude are supported. Only returned scores must fit in a long; one that overflows raises an error. Returns no
    rows if either input is empty.
    """
    pivot_vectors = _choose_pivots(vectors_df, pivots)
    pivot_table_df = _build_pivot_table(vectors_df, pivot_vectors)
    cell_stats = _compute_cell_stats(pivot_table_df, len(pivot_vectors))
    blocks_per_cell = np.maximum(1, np.ceil(cell_stats.sizes / block_rows))
    first_block = _lookup_by_cell(np.cumsum(blocks_per_cell) - blocks_per_cell)
    num_blocks = _lookup_by_cell(blocks_per_cell)
    home_block = (first_block + pmod("lot", num_blocks)).cast("int")
    candidates_df = pivot_table_df.withColumn("block", home_block)
    query_table_df = _build_pivot_table(queries_df, pivot_vectors).withColumn(
        "home", home_block
    )

    home_queries_df = query_table_df.withColumns(
        {"block": col("home"), "floor": lit(None).cast("double")}
    )
    home_group_counts = np.ceil(
        _count_rows_per_cell(query_table_df, len(pivot_vectors))
        / blocks_per_cell
        / block_rows
    )
    home_hits_df = materialize(
        _search_blocks(candidates_df, home_queries_df, home_group_counts, k)
    )
    threshold = when(count("*") >= k, F.min("score").cast("double"))
    thresholds_df = home_hits_df.groupBy(col("query_id").alias("vec_id")).agg(
        threshold.alias("floor")
    )

    routed_df = _route_queries_to_cells(
        query_table_df.join(thresholds_df, "vec_id", "left"), cell_stats
    )
    probes_df = routed_df.withColumn(
        "block", explode(sequence(first_block, first_block + num_blocks - 1))
    ).filter("block <> home")
    probe_group_counts = np.ceil(
        _count_rows_per_cell(routed_df, len(pivot_vectors)) / block_rows
    )
    hits_df = home_hits_df.union(
        _search_blocks(candidates_df, probes_df, probe_group_counts, k)
    )
    ranked_df = top_n_per_group(
        hits_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    overflow_message = format_string(
        "the score of vector %d for query %d does not fit a long", "vec_id", "query_id"
    )
    score = coalesce(col("score").try_cast("long"), raise_error(overflow_message))
    return ranked_df.select("query_id", "rank", "vec_id", score.alias("score"))
