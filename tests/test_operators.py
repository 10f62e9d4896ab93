"""Tests for the skew-resistant operators against brute force, using a hot key that spans many partitions."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from patchloom.operators.ordered import as_of_join, with_previous, with_running_total
from patchloom.operators.overlap import find_overlapping_sets
from patchloom.operators.ranking import get_latest_rows
from tests.builders import to_multiset

pytestmark = pytest.mark.usefixtures("many_partitions")


def generate_skewed_keys(rng, count):
    return rng.choices(["hot", "a", "b", "z"], weights=[20, 1, 2, 1], k=count)


def test_get_latest_rows_returns_one_row_per_key(spark):
    df = spark.createDataFrame(
        [("k", 1, 9), ("k", 2, 1), ("k", 2, 3), ("k", 2, 3), ("j", 0, 0)],
        ["key", "at", "id"],
    )
    assert to_multiset(get_latest_rows(df, ["key"], ["at", "id"])) == {
        ("k", 2, 3): 1,
        ("j", 0, 0): 1,
    }


@pytest.mark.parametrize("known_share", [1.0, 0.01])
def test_previous_non_null_value_carries_across_range_partitions(spark, known_share):
    rng = Random(1)
    rows = [
        (key, ts, ts if rng.random() < known_share else None)
        for ts, key in enumerate(generate_skewed_keys(rng, 400))
    ]
    last_values, expected = {}, []
    for key, ts, value in rows:
        expected.append((key, ts, value, last_values.get(key)))
        last_values[key] = last_values.get(key) if value is None else value
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, at int, value int"
    )
    assert to_multiset(
        with_previous(df, ["key"], ["at"], "value", "previous")
    ) == Counter(expected)


def test_running_totals_continue_across_range_partitions(spark):
    rng = Random(2)
    rows = [
        (key, ts, rng.randint(-3, 9))
        for ts, key in enumerate(generate_skewed_keys(rng, 400))
    ]
    row_numbers = Counter()
    totals = Counter()
    expected = []
    for key, ts, amount in rows:
        row_numbers[key] += 1
        totals[key] += amount
        expected.append((key, ts, amount, row_numbers[key], totals[key]))
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, at int, amount int"
    )
    assert to_multiset(with_running_total(df, ["key"], ["at"], "amount")) == Counter(
        expected
    )


@pytest.mark.parametrize("strict", [False, True])
def test_as_of_join_matches_latest_version_at_probe_time(spark, strict):
    rng = Random(3)
    versions = [
        (key, rng.randint(2, 9), version_id)
        for version_id, key in enumerate(generate_skewed_keys(rng, 60))
    ]
    probes = [
        (probe_id, key, rng.randint(0, 11))
        for probe_id, key in enumerate([*generate_skewed_keys(rng, 200), "new"])
    ]

    def get_latest_version(key, ts):
        candidates = [
            version[1:]
            for version in versions
            if version[0] == key and version[1] <= ts - strict
        ]
        return max(candidates, default=(None, None))

    joined_df = as_of_join(
        spark.createDataFrame(probes, "probe int, key string, at int"),
        spark.createDataFrame(versions, "key string, since int, number int"),
        ["key"],
        "at",
        ["since", "number"],
        strict,
    )
    assert to_multiset(joined_df) == Counter(
        (*probe, *get_latest_version(*probe[1:])) for probe in probes
    )


@pytest.mark.parametrize(
    ("least_shared", "least_similarity", "least_containment"),
    [(1, 0, 0), (3, 0, 0), (1, Fraction(2, 5), 0), (2, 0, Fraction(7, 10))],
)
def test_prefix_filtering_finds_all_overlapping_pairs(
    spark, least_shared, least_similarity, least_containment
):
    rng = Random(7)
    sets = {
        set_id: {0, *rng.sample(range(1, 25), rng.randint(0, 9))}
        for set_id in range(60)
    }
    sets |= {60: sets[1], 61: set(range(40))}
    members_df = spark.createDataFrame(
        [(set_id, element) for set_id in sets for element in sets[set_id]],
        ["set_id", "element"],
    )
    expected = [
        (a, b, len(sets[a]), len(sets[b]), overlap)
        for a, b in combinations(sets, 2)
        if (overlap := len(sets[a] & sets[b]))
        >= max(least_shared, least_similarity * len(sets[a] | sets[b]))
        and overlap >= int(least_containment * min(len(sets[a]), len(sets[b])))
    ]
    pairs_df = find_overlapping_sets(
        members_df, least_shared, least_similarity, least_containment, block_sets=4
    )
    assert to_multiset(
        pairs_df, "set_a", "set_b", "size_a", "size_b", "shared"
    ) == Counter(expected)
