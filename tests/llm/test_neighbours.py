"""Test the posting-list vector index against a brute-force nearest-neighbour search."""

import math
from collections import Counter

import numpy as np
import pytest

from patchloom.llm.centroids import CentroidGraph, fit_balanced_centroids
from patchloom.llm.neighbours import (
    build_index,
    extend_index,
    find_nearest_neighbours,
    open_index,
    save_index,
    filter_valid_vectors,
)
from tests.builders import to_multiset, stored_rows
from tests.llm.corpora import make_materialized_df

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def euclidean_distance(left, right):
    total = 0.0
    for i in range(max(len(left), len(right))):
        diff = sum(left[i : i + 1]) - sum(right[i : i + 1])
        total += diff * diff
    return math.sqrt(total)


def brute_force_neighbours(rows, k, every):
    valid_rows = [
        (vec_id, vector)
        for vec_id, vector in rows
        if vec_id is not None
        and vector
        and all(x is not None and math.isfinite(x) for x in vector)
        and any(vector)
    ]
    for query_id, query in {
        vec_id: vector for vec_id, vector in valid_rows if vec_id % every == 0
    }.items():
        candidates = sorted(
            (euclidean_distance(query, vector), vec_id)
            for vec_id, vector in valid_rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(candidates[:k], 1)
        )


def run_neighbour_search(spark, rows, k, every, shard_rows=16_384, **index_options):
    vectors_df = filter_valid_vectors(
        make_materialized_df(spark, rows, EMBEDDINGS_SCHEMA).selectExpr(
            "*", "1 AS vector", "2 AS lists", "3 AS shard"
        )
    )
    index = build_index(vectors_df, k, **index_options)
    neighbours_df = find_nearest_neighbours(
        index, vectors_df.filter(f"vec_id % {every} = 0"), k, shard_rows
    )
    return index, Counter(map(tuple, neighbours_df.collect()))


def make_clustered_vectors(num_vectors, num_clusters, width=12, seed=1):
    rng = np.random.default_rng(seed)
    return 10 * rng.normal(size=(num_clusters, width))[
        np.arange(num_vectors) % num_clusters
    ] + rng.normal(size=(num_vectors, width))


def test_full_recall_matches_brute_force_on_edge_cases(spark):
    rows = list(
        enumerate([*make_clustered_vectors(120, 6).tolist(), *[[3.0] * 12] * 70])
    )
    rows += [
        (400, None),
        (405, [1.0, None]),
        (410, [math.nan] * 8),
        (415, [-math.inf]),
        (420, [1e30] * 8),
    ]
    rows += [
        (425, []),
        (430, [0.0, -0.0]),
        (-435, [9.0]),
        (440, [5e5] * 15),
        (445, [1e200]),
        (None, [1.0]),
        rows[5],
    ]
    rows += [rows[8]] * 30
    index, neighbours = run_neighbour_search(
        spark, rows, k=5, every=5, shard_rows=25, recall=1.0, list_rows=6
    )
    assert neighbours == Counter(brute_force_neighbours(rows, 5, 5))
    assert index.homes.sum() == 225 and index.sizes.max() > 25


def test_queries_do_not_scan_every_duplicate_vector(spark):
    rows = list(
        enumerate(
            [*[[3.0] * 4] * 600, *make_clustered_vectors(40, 4, width=4).tolist()]
        )
    )
    rows += [rows[0]] * 20 + [rows[2]] * 2
    vectors_df = filter_valid_vectors(
        make_materialized_df(spark, rows, EMBEDDINGS_SCHEMA)
    )
    index = build_index(vectors_df, k=5, recall=1.0)
    with stored_rows() as materialized_counts:
        neighbours_df = find_nearest_neighbours(
            index, vectors_df.filter("vec_id % 10 = 0"), k=5, shard_rows=50
        )
    assert Counter(map(tuple, neighbours_df.collect())) == Counter(
        brute_force_neighbours(rows, 5, 10)
    )
    assert index.homes.sum() == len(rows) and max(materialized_counts) <= 3 * 64


@pytest.mark.parametrize(
    "centres, share_read", [(1, 0.5), (40, 0.05)], ids=["one cloud", "clusters"]
)
def test_recall_matches_index_estimate(spark, centres, share_read):
    rows = list(enumerate(make_clustered_vectors(3000, centres).tolist()))
    index, neighbours = run_neighbour_search(
        spark, rows, k=10, every=50, shard_rows=1000, list_rows=12
    )
    ground_truth = {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_neighbours(rows, 10, 50)
    }
    recall = np.mean(
        [
            (query_id, vec_id, score) in ground_truth
            for query_id, _, vec_id, score in neighbours
        ]
    )
    assert (
        len(neighbours) == 600
        and recall >= 0.9
        and recall == pytest.approx(index.recall, abs=0.04)
    )

    probe_counts = [
        len(index.graph.select(np.array(vector), index.ratio, 8))
        for _, vector in rows[::50]
    ]
    assert np.mean(probe_counts) < share_read * len(index.sizes)
    assert index.homes.sum() < index.sizes.sum() <= 4 * index.homes.sum()


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(0, [1.0]), (1, [3.0]), (2, [-1.0])]]
)
def test_handles_fewer_candidates_than_k(spark, rows):
    assert run_neighbour_search(spark, rows, k=5, every=5)[1] == Counter(
        brute_force_neighbours(rows, 5, 5)
    )


def test_saved_index_round_trips_and_accepts_out_of_distribution_vectors(
    spark, tmp_path
):
    rows = list(enumerate(make_clustered_vectors(600, 10).tolist()))
    new_rows = list(enumerate(make_clustered_vectors(400, 4, seed=2).tolist(), 600))
    index, neighbours = run_neighbour_search(spark, rows, k=10, every=20, list_rows=12)
    with pytest.raises(FileNotFoundError, match="no complete index"):
        open_index(spark, str(tmp_path))
    save_index(index, str(tmp_path))
    loaded_index = open_index(spark, str(tmp_path))
    vectors_df = filter_valid_vectors(
        make_materialized_df(spark, rows + new_rows, EMBEDDINGS_SCHEMA)
    )
    assert (loaded_index.ratio, loaded_index.recall) == (index.ratio, index.recall)
    loaded_neighbours_df = find_nearest_neighbours(
        loaded_index, vectors_df.filter("vec_id % 20 = 0 AND vec_id < 600")
    )
    assert Counter(map(tuple, loaded_neighbours_df.collect())) == neighbours

    extended_index = extend_index(loaded_index, vectors_df.filter("vec_id >= 600"))
    assert (
        extended_index.homes.sum()
        == extended_index.postings.select("lot").distinct().count()
        == 1000
    )
    pairs = to_multiset(
        find_nearest_neighbours(extended_index, vectors_df.filter("vec_id % 20 = 0")),
        "query_id",
        "vec_id",
    )
    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(rows + new_rows, 10, 20)
    }
    assert len(pairs) == 500 and len(ground_truth & set(pairs)) >= 450


def test_posting_lists_are_balanced_under_skewed_density():
    points = np.vstack(
        [make_clustered_vectors(3000, 1) / 100, make_clustered_vectors(1000, 50)]
    )
    list_sizes = np.bincount(
        CentroidGraph(fit_balanced_centroids(points, 100)).assign(points, 1, 1.0)[0][
            :, 0
        ]
    )
    assert list_sizes.max() <= 3 * 40


def test_replicates_only_vectors_near_cluster_boundaries():
    graph = CentroidGraph(np.array([[-1.0], [1.0]]))
    assert graph.assign(np.array([[0.02], [0.5]]), 4, 1.1)[1].sum(axis=1).tolist() == [
        2,
        1,
    ]


def test_graph_search_finds_centroids_within_distance_ratio():
    points = make_clustered_vectors(8000, 100)
    graph = CentroidGraph(fit_balanced_centroids(points, 2000))
    num_found = 0
    num_expected = 0
    for point in points[::97] + 0.3:
        distances = np.linalg.norm(graph.centroids - point, axis=1)
        expected_ids = set(np.flatnonzero(distances <= 1.5 * distances.min()))
        num_found = num_found + len(expected_ids & set(graph.select(point, 1.5, 1)))
        num_expected = num_expected + len(expected_ids)
    assert num_found >= 0.98 * num_expected
    assert len(graph.select(points[0], math.inf, 1)) == 2000
