"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from patchloom.llm import near_duplicates
from patchloom.llm.minhash import MinHashMatcher
from patchloom.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from patchloom.llm.prefix_filter import find_candidate_groups
from tests.builders import to_multiset, stored_rows
from tests.llm.corpora import (
    replace_random_words,
    make_edge_case_rows,
    generate_words,
    make_materialized_df,
    split_words,
)


def get_shingles(doc_text, shingle_size):
    words = [word.encode().lower() for word in split_words(doc_text)]
    return (
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(1, len(words) - shingle_size + 1))
        }
        if words
        else set()
    )


def brute_force_duplicate_groups(rows, shingle_size):
    shingle_sets = [get_shingles(doc_text, shingle_size) for _, doc_text in rows]
    groups = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            for i in (merged := groups[left] | groups[right]):
                groups[i] = merged
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        min_doc_id = min(
            (rows[i][0] for i in group if rows[i][0] is not None), default=None
        )
        yield doc_id, len(shingles), min_doc_id, doc_id == min_doc_id


def make_near_duplicate_rows(shingle_size):
    hot_words = generate_words("hot", 150)
    chain_words = generate_words("drift", 400)
    threshold_words = generate_words("edge", 99 + shingle_size)
    texts = [
        replace_random_words(hot_words, seed % 10 / 40 / shingle_size, seed)
        for seed in range(150)
    ]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 9)]
    texts += [
        threshold_words,
        threshold_words[:-20],
        threshold_words[21:],
        [word.upper() for word in hot_words],
        ["One"],
        ["one", "two"],
        ["É"],
        ["é"],
    ]
    texts += [
        generate_words("boilerplate", 60) + generate_words(seed, 15)
        for seed in range(40)
    ]
    return [
        (doc_id * 37 % 1009, " ".join(words)) for doc_id, words in enumerate(texts)
    ] + [(None, "ONE"), *make_edge_case_rows()]


@pytest.mark.parametrize(
    "size, tile_bytes, crowd", [(2, 1 << 22, 64), (2, 30_000, 4), (5, 80_000, 0)]
)
def test_matches_brute_force(spark, monkeypatch, size, tile_bytes, crowd):
    monkeypatch.setattr(near_duplicates, "_CROWD", crowd)
    rows = make_near_duplicate_rows(size)
    grouped_df = group_near_duplicates(
        make_materialized_df(spark, rows), MinHashMatcher(size), tile_bytes
    )
    assert to_multiset(grouped_df.drop("text")) == Counter(
        brute_force_duplicate_groups(rows, size)
    )


def test_similar_texts_always_share_a_candidate_group(spark):
    rows = list(
        enumerate(
            doc_text
            for _, doc_text in make_near_duplicate_rows(2)
            if split_words(doc_text)
        )
    )
    nodes_df = make_materialized_df(spark, rows, "node long, text string").selectExpr(
        "*", "node AS component"
    )
    group_by_node = dict(find_candidate_groups(nodes_df, MinHashMatcher(2)).collect())
    assert all(
        group_by_node[node] == group_by_node[min_node]
        for node, _, min_node, is_canonical in brute_force_duplicate_groups(rows, 2)
        if not is_canonical
    )


@pytest.mark.parametrize(
    "own_words, groups", [(3, 1), (9, 1200)], ids=["linked", "just under the threshold"]
)
def test_work_scales_linearly_with_group_size(spark, monkeypatch, own_words, groups):
    work_counts = []
    original_links = near_duplicates._links
    original_blocks = near_duplicates._blocks

    def spy_links(candidates_df, matcher):
        work_counts.append(candidates_df.count())
        return original_links(candidates_df, matcher)

    def spy_blocks(*args):
        work_counts.append(
            original_blocks(*args)
            .selectExpr("zeroifnull(sum(size(left) * size(right)))")
            .first()[0]
        )
        return original_blocks(*args)

    monkeypatch.setattr(near_duplicates, "_links", spy_links)
    monkeypatch.setattr(near_duplicates, "_blocks", spy_blocks)
    materialized_totals = []
    for num_docs in (600, 1200):
        docs = make_materialized_df(
            spark,
            [
                (
                    doc_id,
                    " ".join(
                        generate_words("shared", 60) + generate_words(doc_id, own_words)
                    ),
                )
                for doc_id in range(num_docs)
            ],
        )
        with stored_rows() as materialized_counts:
            grouped_df = group_near_duplicates(
                docs, MinHashMatcher(2), tile_bytes=200_000
            )
        materialized_totals.append(sum(materialized_counts))
        assert sum(work_counts) < 2 * num_docs
        work_counts.clear()
    assert (
        materialized_totals[1] < 2.3 * materialized_totals[0]
        and grouped_df.filter("kept").count() == groups
    )


def test_keeps_exactly_one_row_per_group(spark):
    words = generate_words(1, 200)
    original = " ".join(words)
    near_duplicate = " ".join(words[1:])
    unrelated = " ".join(generate_words(2, 50))
    rows = [
        (3, original),
        (3, original),
        (3, near_duplicate),
        (4, near_duplicate),
        (None, original),
        (None, unrelated),
        (None, unrelated),
        (7, ""),
        (8, None),
    ]
    assert to_multiset(
        drop_near_duplicates(make_materialized_df(spark, rows)).select("doc_id")
    ) == Counter([(3,), (None,), (7,), (8,)])


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    matcher = MinHashMatcher(1)
    retained_counts = Counter()
    for seed in range(300):
        words = [f"{seed}-{i}" for i in range(100)]
        texts = pa.array(" ".join(words[:num_words]) for num_words in (100, 80, 50))
        signatures = np.stack(
            [
                np.frombuffer(signature, np.uint16)
                for _, signature in matcher.sketches(texts)
            ]
        )
        retained_counts.update(
            matcher.plausible(signatures[0], signatures, np.array([1, 2])).tolist()
        )
    assert retained_counts == {1: 300}


def test_higher_miss_probability_increases_rows_per_band():
    assert (
        MinHashMatcher(miss_probability=0.05).band_rows
        > MinHashMatcher().band_rows
        == 6
    )
