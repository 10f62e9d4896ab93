"""Test the graph algorithms against brute-force reference implementations."""

from collections import Counter
from itertools import pairwise, permutations
from random import Random

import pytest

from patchloom.analytics.supersedence import (
    find_terminal_fixes,
    compute_fix_coverage,
    build_install_plan,
)
from patchloom.operators.blocks import (
    split_ranges_into_blocks,
    explode_enclosing_blocks,
)
from patchloom.operators.components import connected_components
from patchloom.operators.cover import greedy_set_cover
from patchloom.operators.graph import strongly_connected_components, find_reaching_roots
from patchloom.operators.reach import (
    count_reachable,
    build_reachability_index,
    sum_reachable,
)
from patchloom.operators.stretches import CHUNK_ROWS
from patchloom.sources.scratch import materialize
from tests.brute_force import bfs_distances, greedy_cover_picks, group_into_sets
from tests.builders import (
    to_multiset,
    make_bulletin,
    make_remediation,
    make_input_df,
    stored_rows,
)


def make_graph_cases():
    rng = Random(5)
    shuffled_nodes = rng.sample(range(70), 70)
    return {
        "chain": list(pairwise(range(34))),
        "shuffled chain": list(pairwise(shuffled_nodes)),
        "circle with tails": [
            *pairwise(range(17)),
            (16, 0),
            (20, 3),
            (5, 21),
            (21, 21),
        ],
        "ladder": [(node, node + step) for node in range(20) for step in (1, 2, 2)],
        "star": [(0, node) for node in range(1, 40)]
        + [(node, 0) for node in range(40, 50)],
        "dense circle": [
            *permutations(range(7), 2),
            (7, 0),
            (6, 8),
            (8, 9),
            (9, 3),
            (9, 10),
        ],
        "linked circles": [
            (0, 1),
            (1, 0),
            (1, 2),
            (2, 3),
            (3, 4),
            (4, 5),
            (5, 3),
            (5, 6),
        ],
        "tangle": [(rng.randrange(25), rng.randrange(25)) for _ in range(45)],
        "sparse": [(rng.randrange(90), rng.randrange(90)) for _ in range(70)],
        "comb": [
            *pairwise(range(25)),
            *((node, 60 - node) for node in range(25)),
            *((node, 70) for node in (38, 50)),
        ],
        "circle of trees": [
            (30, 31),
            (31, 32),
            (32, 30),
            *((30 + node % 3, node) for node in range(6)),
            (0, 23),
            (0, 46),
        ],
    }


@pytest.fixture(scope="module")
def graphs(spark):
    """Return all test graphs as one edge DataFrame, and the shortest-path distance for every reachable node pair."""
    edges_by_shape, distances = make_graph_cases(), {}
    for shape, edges in edges_by_shape.items():
        neighbours = group_into_sets(edges)
        for start in neighbours:
            distances |= {
                (shape, start, end): distance
                for end, distance in bfs_distances(start, neighbours).items()
                if distance
            }
    rows = [(shape, *edge) for shape, edges in edges_by_shape.items() for edge in edges]
    return (
        materialize(
            spark.createDataFrame(rows, ["shape", "source", "target"]).coalesce(1)
        ),
        distances,
    )


def indexed(edges_df, stretch_rows=CHUNK_ROWS):
    edges_df = edges_df.selectExpr(
        *(
            f"struct(shape, {endpoint} AS id) AS {endpoint}"
            for endpoint in ("source", "target")
        )
    )
    return build_reachability_index(
        edges_df.selectExpr("explode(array(source, target)) AS node").distinct(),
        edges_df,
        stretch_rows,
    )


@pytest.fixture(scope="module")
def covering(graphs):
    """Return the reachability index, a DataFrame assigning an element to most nodes, and each node's BFS reachable set."""
    edges_df, distances = graphs
    index = indexed(edges_df)
    members_df = index.places.filter("node.id % 5 > 0").selectExpr(
        "*", "struct(node.shape, node.id % 23) AS element"
    )
    self_pairs = [
        (shape, node, node)
        for shape, edges in make_graph_cases().items()
        for edge in edges
        for node in edge
    ]
    return (
        index,
        materialize(members_df),
        group_into_sets(
            ((shape, start), end) for shape, start, end in [*self_pairs, *distances]
        ),
    )


def get_node_elements(nodes):
    return {node % 23 for node in nodes if node % 5}


def test_count_reachable_matches_bfs(covering):
    index, members_df, reachable_sets = covering
    expected = Counter(
        (*node, len(nodes), len(get_node_elements(nodes)))
        for node, nodes in reachable_sets.items()
    )
    assert (
        to_multiset(count_reachable(index, members_df), "node.*", "nodes", "elements")
        == expected
    )


def test_greedy_set_cover_of_reachable_elements_matches_sequential_algorithm(covering):
    index, members_df, reachable_sets = covering
    picks = greedy_cover_picks(
        {
            node: {(node[0], item) for item in get_node_elements(nodes)}
            for node, nodes in reachable_sets.items()
        }
    )
    assert to_multiset(
        greedy_set_cover(index, members_df), "node.*", "gain"
    ) == Counter((*node, gain) for node, gain, _ in picks)


def test_reachability_index_is_independent_of_chunk_size(graphs, covering):
    columns = "node.*", "place", "stop"
    assert to_multiset(
        indexed(graphs[0], stretch_rows=7).ranges, *columns
    ) == to_multiset(covering[0].ranges, *columns)


def test_sum_reachable_counts_each_reachable_node_once(covering):
    index, _, reachable_sets = covering
    amounts_by_node = group_into_sets(
        (node, target)
        for node, nodes in reachable_sets.items()
        for target in nodes
        if target % 4 == 0
    )
    totals_df = sum_reachable(
        index,
        index.places.filter("node.id % 4 = 0").selectExpr("node", "node.id AS amount"),
    )
    assert to_multiset(totals_df, "node.*", "amount") == Counter(
        (*node, sum(amounts)) for node, amounts in amounts_by_node.items()
    )


@pytest.mark.parametrize("stretch_rows", [40, CHUNK_ROWS])
def test_find_reaching_roots_returns_count_max_root_and_shortest_distance(
    graphs, stretch_rows
):
    edges_df, distances = graphs
    non_roots = {(shape, end) for shape, _, end in distances}
    roots_by_node = group_into_sets(
        ((key[0], key[2]), (key[1], distance))
        for key, distance in distances.items()
        if key[:2] not in non_roots
    )
    expected = Counter(
        (*node, len(roots), *max(roots)) for node, roots in roots_by_node.items()
    )
    assert to_multiset(find_reaching_roots(edges_df, "shape", stretch_rows)) == expected


def test_block_join_matches_each_point_to_containing_ranges_exactly_once(spark):
    ranges_df = spark.range(1, 20).selectExpr(
        "id AS place", "explode(sequence(id + 1, 20)) AS stop"
    )
    points_df = explode_enclosing_blocks(spark.range(22).toDF("place"), 5).selectExpr(
        "block", "place AS point"
    )
    expected = Counter(
        (start, stop, point)
        for start, stop in ranges_df.collect()
        for point in range(start, stop)
    )
    assert (
        to_multiset(
            split_ranges_into_blocks(ranges_df).join(points_df, "block").drop("block")
        )
        == expected
    )


def test_strongly_connected_components_group_mutually_reachable_nodes(graphs):
    edges_df, distances = graphs
    mutually_reachable = group_into_sets(
        ((shape, start), end)
        for shape, start, end in distances
        if (shape, end, start) in distances
    )
    rows = strongly_connected_components(edges_df, "shape").collect()
    components = group_into_sets(((row.shape, row.component), row.node) for row in rows)
    assert len(rows) == len(mutually_reachable)
    assert {
        (row.shape, row.node): components[row.shape, row.component] - {row.node}
        for row in rows
    } == mutually_reachable


@pytest.mark.parametrize("task_links", [1, 1000])
def test_connected_components_match_bfs(spark, task_links):
    edges = [
        (f"{shape} {a}", f"{shape} {b}")
        for shape, pairs in make_graph_cases().items()
        for a, b in pairs
    ]
    neighbours = group_into_sets(
        pair for a, b in edges if a != b for pair in ((a, b), (b, a))
    )
    rows = connected_components(
        spark.createDataFrame(edges, ["source", "target"]), task_links
    ).collect()
    assert len(rows) == len(neighbours)
    components = group_into_sets((row.component, row.node) for row in rows)
    assert all(
        members == bfs_distances(component_id, neighbours).keys()
        for component_id, members in components.items()
    )


def test_greedy_set_cover_matches_sequential_algorithm(spark):
    rng = Random(6)
    pairs_by_scope = {
        1: [(f"s{rng.randrange(14)}", rng.randrange(30)) for _ in range(60)],
        2: [(name, item) for name in ("\U0001f600", "￮") for item in (1, 2)],
        3: [(f"s{i}", i + step) for i in range(5) for step in (0, 1)],
    }
    rows = [(scope, *pair) for scope, pairs in pairs_by_scope.items() for pair in pairs]
    members_df = materialize(
        spark.createDataFrame(rows, ["scope", "name", "item"])
    ).selectExpr("struct(scope, name) AS node", "struct(scope, item) AS element")
    self_loop_index = build_reachability_index(
        members_df.select("node").distinct(),
        members_df.selectExpr("node AS source", "node AS target"),
    )
    picks_df = greedy_set_cover(
        self_loop_index, members_df.join(self_loop_index.places, "node")
    ).select("node.*", "gain")
    expected = [
        (scope, *pick[:2])
        for scope, pairs in pairs_by_scope.items()
        for pick in greedy_cover_picks(group_into_sets(pairs))
    ]
    assert to_multiset(picks_df) == Counter(expected)


def test_fix_coverage_with_many_roots_superseding_long_chain(spark):
    chain_length = 20_000
    edges = [(f"link{i}", f"link{i - 1}" if i else None) for i in range(chain_length)]
    edges += [(f"root{i}", f"link{chain_length - 1}") for i in range(chain_length)]
    entries = [
        {"CVE": fix, "Remediations": [make_remediation(fix, supersedes=superseded)]}
        for fix, superseded in edges
    ]
    coverage_df = compute_fix_coverage(
        make_input_df(spark, "bulletins", [make_bulletin(1, entries)])
    )
    superseded_counts = [*range(chain_length), *[chain_length] * chain_length]
    assert to_multiset(coverage_df) == Counter(
        (1, fix, 1, count, count + 1)
        for (fix, _), count in zip(edges, superseded_counts)
    )


def make_supersedence_bulletins_df(spark, edges):
    entries = [
        {"CVE": cve, "Remediations": [make_remediation(fix, supersedes=superseded)]}
        for fix, superseded, cve in edges
    ]
    return make_input_df(spark, "bulletins", [make_bulletin(1, entries)])


def test_materialized_rows_stay_linear_with_side_branch_at_every_fix(spark):
    chain_length = 500
    edges = [
        (f"roll{i}", f"{'zap' if i % 2 else 'hot'}{i},roll{max(0, i - 1)}", f"C{i}")
        for i in range(chain_length)
    ]
    edges += [
        (f"{'zap' if i % 2 else 'hot'}{i}", None, f"C{i + 1}")
        for i in range(chain_length)
    ]
    with stored_rows() as row_counts:
        coverage_df = compute_fix_coverage(make_supersedence_bulletins_df(spark, edges))
        plan_df = build_install_plan(make_supersedence_bulletins_df(spark, edges))
    expected = [(1, 2 * i + 1, i + 2) for i in range(chain_length)] + [
        (1, 0, 1)
    ] * chain_length
    assert to_multiset(coverage_df) == Counter(
        (1, fix, *counts) for (fix, *_), counts in zip(edges, expected)
    )
    assert plan_df.collect() == [
        (1, 1, f"roll{chain_length - 1}", chain_length + 1, 0)
    ] and max(row_counts) < 5 * len(edges)


def test_materialized_rows_stay_linear_with_many_terminal_fixes_superseding_chain(
    spark,
):
    chain_length = 200
    edges = [(f"link{i}", f"link{max(0, i - 1)}", None) for i in range(chain_length)]
    edges += [
        (f"root{i}", f"link{chain_length - 1}", None) for i in range(chain_length)
    ]
    with stored_rows() as row_counts:
        terminal_fixes_df = find_terminal_fixes(
            make_supersedence_bulletins_df(spark, edges)
        )
    expected = [
        (chain_length, "root99", chain_length - i) for i in range(chain_length)
    ] + [(1, f"root{i}", 0) for i in range(chain_length)]
    assert to_multiset(terminal_fixes_df) == Counter(
        (1, fix, *values) for (fix, *_), values in zip(edges, expected)
    )
    assert max(row_counts) < 2 * len(edges)


def test_materialized_rows_stay_linear_with_distinct_terminal_fix_per_chain_node(spark):
    chain_length = 500
    edges = [(f"link{i}", f"link{max(0, i - 1)}", None) for i in range(chain_length)]
    edges += [(f"root{i:03}", f"link{i}", None) for i in range(chain_length)]
    with stored_rows() as row_counts:
        terminal_fixes_df = find_terminal_fixes(
            make_supersedence_bulletins_df(spark, edges)
        )
    expected = [
        (chain_length - i, "root499", chain_length - i) for i in range(chain_length)
    ]
    expected += [(1, f"root{i:03}", 0) for i in range(chain_length)]
    assert to_multiset(terminal_fixes_df) == Counter(
        (1, fix, *values) for (fix, *_), values in zip(edges, expected)
    )
    assert max(row_counts) < 3 * len(edges)
