"""Tests for repeated passage removal against a brute-force index of all word windows."""

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from patchloom.llm import substrings
from patchloom.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_words,
    make_materialized_df,
    text,
    split_words,
)


def brute_force_passage_removal(rows, window_size):
    ranked_docs = [
        (math.inf if doc_id is None else doc_id, split_words(value))
        for doc_id, value in rows
    ]
    min_rank_by_window = {}
    for rank, words in sorted(ranked_docs):
        for start in range(len(words) - window_size + 1):
            min_rank_by_window.setdefault(
                tuple(words[start : start + window_size]), rank
            )
    for (doc_id, _), (rank, words) in zip(rows, ranked_docs):
        duplicate_starts = (
            start
            for start in range(len(words) - window_size + 1)
            if min_rank_by_window[tuple(words[start : start + window_size])] < rank
        )
        removed_positions = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        yield doc_id, len(words), len(removed_positions), tuple(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )


def make_overlapping_rows():
    rng = Random(1)
    frequent_passage = generate_words("hot", 60)
    passages = [generate_words(seed, 8 + seed) for seed in range(12)]
    rows = [
        (-5, " ".join(frequent_passage[:13])),
        (None, " ".join(frequent_passage)),
        (500, " ".join(generate_words("self", 20) * 3)),
    ]
    for doc_id in rng.sample(range(300), 150):
        words = [
            *generate_words(f"own {doc_id}", rng.randrange(20)),
            *rng.choice(passages),
            *(frequent_passage * (doc_id % 3 == 0)),
        ]
        rows.append(
            (doc_id, "".join(word + rng.choice([" ", "\n", " \t"]) for word in words))
        )
    return rows + make_edge_case_rows()


@pytest.mark.parametrize(
    "settings",
    [
        pytest.param({}, id="one block"),
        pytest.param(
            {"block_bytes": 20_000, "sketch_width": 50_000}, id="many blocks and shards"
        ),
        pytest.param(
            {"block_bytes": 20_000, "sketch_width": 25_000, "fan_out": 4},
            id="one level of relays",
        ),
        pytest.param(
            {"block_bytes": 20_000, "sketch_width": 50_000, "fan_out": 2},
            id="two levels of relays",
        ),
        pytest.param({"window": 1, "block_bytes": 90_000}, id="single words"),
        pytest.param({"window": 50}, id="long windows"),
    ],
)
def test_matches_brute_force(spark, settings):
    rows = make_overlapping_rows()
    result_rows = remove_repeated_passages(
        make_materialized_df(spark, rows), **settings
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(split_words(row.text)))
        for row in result_rows
    )
    assert actual == Counter(
        brute_force_passage_removal(rows, settings.get("window", 13))
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, " a b c  d\n"),
        (2, "x\ty\na b\nc z  w a b c\n"),
        (3, "b c d"),
        (4, "A b c"),
    ]
    result_rows = (
        remove_repeated_passages(make_materialized_df(spark, rows), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.removed_spans) for row in result_rows] == [
        (" a b c  d\n", []),
        ("x\ty\nz  w", [(2, 5), (7, 10)]),
        ("", [(0, 3)]),
        ("A b c", []),
    ]


@pytest.mark.parametrize("width, most_unique_passing", [(64, 1), (80_000, 0.03)])
def test_merged_sketches_have_no_false_negatives_and_bounded_false_positives(
    width, most_unique_passing
):
    blocks = [
        pa.table(
            {
                "block": [block_id],
                "doc_id": [block_id],
                "text": [f"{text('shared', 112)} {text(block_id, 10_000)}"],
            }
        )
        for block_id in range(2)
    ]
    windows = [substrings._build_windows(block, 13, 1) for block in blocks]
    estimates = substrings._estimate_duplicates(
        pa.concat_tables(map(substrings._build_sparse_sketch, blocks, windows)), width
    )
    candidates = substrings._find_duplicate_candidates(
        windows[0], estimates[:1]
    ).members
    assert set(range(100)) <= set(candidates)
    assert np.count_nonzero(candidates >= 100) <= most_unique_passing * 10_000


@pytest.mark.parametrize(
    "shards, levels", [(1, 0), (4096, 0), (4097, 1), (8_000_000, 1), (2**24 + 1, 2)]
)
def test_block_fan_out_is_bounded_for_any_shard_count(shards, levels):
    actual_levels, level_bits = substrings._plan_relay_tree(shards, 4096)
    block = pa.table({"block": [0], "doc_id": [0], "text": [text(0, 50_000)]})
    messages = substrings._build_sparse_sketch(
        block, substrings._build_windows(block, 13, shards, actual_levels * level_bits)
    )
    assert actual_levels == levels and len(messages) <= 4096 and 2**level_bits <= 4096


def test_relay_deduplicates_windows_keeping_smallest_id():
    claims = np.array([[7, 9, 7, 7], [1, 1, 1, 1], [4, 8, -3, -3]]).view(np.uint64)
    merged = substrings._merge_claims(claims, 100)
    assert merged.entries.view(np.int64).T.tolist() == [[7, 1, -3], [9, 1, 8]]
    assert merged.marked.tolist() == [True, False, False, False]
