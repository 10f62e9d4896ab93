"""Tests for top-k inner product search against a brute-force reference."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from patchloom.llm.search import CellStats, PivotBlock, quantize, top_inner_products
from tests.builders import to_multiset
from tests.llm.corpora import make_materialized_df

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_inner_products(rows, k):
    quantized_rows = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    candidates_by_query = defaultdict(list)
    for query_id, query in quantized_rows:
        if query_id % 5 == 0:
            candidates_by_query[query_id] += [
                (-sum(map(int.__mul__, query, v)), vec_id)
                for vec_id, v in quantized_rows
                if vec_id != query_id
            ]
    for query_id, candidates in candidates_by_query.items():
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        )


def run_inner_product_search(spark, rows, **settings):
    vectors_df = quantize(
        make_materialized_df(spark, rows, EMBEDDINGS_SCHEMA).selectExpr(
            "*", "1 AS vector", "2 AS block", "3 AS score"
        )
    )
    return to_multiset(
        top_inner_products(vectors_df, vectors_df.filter("vec_id % 5 = 0"), **settings)
    )


@pytest.mark.parametrize(
    "settings", [{"k": 5}, {"k": 40, "pivots": 3, "block_rows": 30}]
)
def test_matches_brute_force(spark, settings):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    vectors = [
        (centres[n % 6] + rng.normal(size=8) / 10) * rng.choice([0.01, 1, 30])
        for n in range(240)
    ]
    rows = list(
        enumerate(vector.tolist() for vector in vectors + [centres[0] * 31] * 120)
    )
    rows += [
        (400, None),
        (405, [1.0, None]),
        (410, [math.nan] * 8),
        (415, [math.inf] * 8),
    ]
    rows += [
        (425, []),
        (430, [0.0] * 8),
        (-435, [9.0]),
        (440, [5e5] * 11),
        (None, [99.0] * 8),
        rows[5],
        rows[7],
    ]
    rows += [rows[8]] * 100
    assert run_inner_product_search(spark, rows, **settings) == Counter(
        brute_force_top_inner_products(rows, settings["k"])
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(0, [1.0]), (1, [-0.001]), (2, [-0.002])]]
)
def test_fewer_candidates_than_k(spark, rows):
    assert run_inner_product_search(spark, rows) == Counter(
        brute_force_top_inner_products(rows, 5)
    )


def test_supports_large_norm_vectors_when_returned_scores_do_not_overflow(spark):
    rows = [
        (0, [1.0, 0.5]),
        (1, [1e7, 0.0]),
        (2, [0.5, 1.0]),
        (3, [1.0, 1.0]),
        (50, [0.0, 1e7]),
        (4, [-1e30, -1e30]),
    ]
    rows += [
        (55, [1.0, 0.0, 3e38, 3e38]),
        (6, [2.0, 0.0, 3e38, -3e38]),
        (7, [3.0, 0.0, 0.0, 0.0, 1e200]),
        (60, [0.0]),
    ]
    actual = run_inner_product_search(spark, rows, k=3, block_rows=4)
    assert actual == Counter(brute_force_top_inner_products(rows, 3))
    assert (0, 1, 1, 655_360_000_000) in actual and (55, 3, 6, 2 * 256**2) in actual


@pytest.mark.parametrize("sign", [1, -1])
def test_raises_when_returned_score_overflows_long(spark, sign):
    with pytest.raises(Exception, match="vector 1 for query 0 does not fit a long"):
        run_inner_product_search(spark, [(0, [2e7]), (1, [sign * 2e7])])


def test_pivots_prune_most_candidates_for_clustered_vectors():
    rng = np.random.default_rng(5)
    centres = rng.integers(-1000, 1000, (20, 16))
    vectors = centres[np.arange(2000) % 20] + rng.integers(-20, 20, (2000, 16))
    distances = np.linalg.norm(vectors[:, None] - centres, axis=2)
    _, scores, num_scored = PivotBlock(np.arange(2000), vectors, distances).search(
        0, vectors[0], distances[0], 5
    )
    assert scores.tolist() == sorted(vectors[1:] @ vectors[0], reverse=True)[:5]
    assert num_scored < 200


def test_cell_pruning_keeps_cells_meeting_score_threshold_and_skips_most_others():
    rng = np.random.default_rng(6)
    pivots = np.vstack([np.zeros(16, int), rng.integers(-1000, 1000, (20, 16))])
    vectors = pivots[1 + np.arange(2000) % 20] + rng.integers(-20, 20, (2000, 16))
    distances = np.linalg.norm(vectors[:, None] - pivots, axis=2)
    cell_masks = distances.argmin(axis=1) == np.arange(21)[:, None]
    min_distances = np.stack(
        [distances[mask].min(axis=0, initial=np.inf) for mask in cell_masks]
    )
    max_distances = np.stack(
        [distances[mask].max(axis=0, initial=0) for mask in cell_masks]
    )
    cell_stats = CellStats(cell_masks.sum(axis=1), min_distances, max_distances)
    scores = vectors[:100] @ vectors.T

    for k in (5, 500):
        thresholds = np.sort(scores)[:, -k]
        required_cells = (scores >= thresholds[:, None]) @ cell_masks.T
        assert cell_stats.within_reach(distances[:100], thresholds)[
            required_cells
        ].all()
    assert cell_stats.within_reach(distances[:100], np.sort(scores)[:, -5]).mean() < 0.1


@pytest.mark.parametrize("size", [2**bits for bits in (2, 9, 10, 11, 13, 24, 25, 28)])
def test_distinguishes_scores_differing_by_one_at_every_magnitude(size):
    vectors = np.random.default_rng(7).integers(-2, 3, (300, 8)) + np.array(
        [size] * 6 + [0, 0]
    )
    distances = np.linalg.norm(
        vectors[:, None] - np.vstack([np.zeros(8), vectors[:7]]), axis=2
    )
    block = PivotBlock(np.arange(300), vectors, distances)
    for query_id in range(20):
        ids, scores, _ = block.search(
            query_id, vectors[query_id], distances[query_id], 5
        )
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(vectors @ vectors[query_id])
            if vec_id != query_id
        )
        assert list(zip(-scores, ids)) == ranked[:5]
