"""Test detection of injected benchmark items, and alignment against a reference Smith-Waterman implementation."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from patchloom.llm import decontamination
from patchloom.llm.decontamination import align, flag_contamination
from tests.llm.corpora import (
    replace_random_words,
    make_edge_case_rows,
    generate_words,
    make_materialized_df,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_smith_waterman(item, passage):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if item_word == passage_word else -1),
                    prev_row[j + 1] - 1,
                    row[j] - 1,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


@given(*[st.lists(st.integers(0, 4), max_size=14)] * 2)
def test_alignment_matches_reference_smith_waterman(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_smith_waterman(item, passage)
        == reference_smith_waterman(item, passage[start:end])
    )


@pytest.mark.parametrize("shelf_bytes", [1 << 20, 300])
def test_edited_copy_scores_match_all_pairs_alignment(spark, shelf_bytes):
    items = [generate_words(f"item {i}", 20 + 5 * i) for i in range(5)]
    documents = []
    for seed in range(90):
        edited_copy = replace_random_words(items[seed % 5], seed % 9 / 16, seed)
        edited_copy[7 : 7 + seed % 3] = generate_words(f"added {seed}", seed % 4)
        documents.append(
            generate_words(f"before {seed}", seed)
            + edited_copy
            + generate_words(f"after {seed}", 30)
        )
    rows = [
        (doc_id, " ".join(words)) for doc_id, words in enumerate(documents)
    ] + make_edge_case_rows()
    benchmark_df = make_materialized_df(
        spark,
        [(item_id, " ".join(words)) for item_id, words in enumerate(items)],
        ITEMS_SCHEMA,
    )
    flagged_rows = (
        flag_contamination(
            make_materialized_df(spark, rows), benchmark_df, shelf_bytes=shelf_bytes
        )
        .drop("text")
        .collect()
    )

    similarities = {
        (doc_id, item_id): reference_smith_waterman(item, words) / 2 / len(item)
        for doc_id, words in enumerate(documents)
        for item_id, item in enumerate(items)
    }
    expected = {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.5
    }
    assert 30 < len(expected) < 80 and len(flagged_rows) == len(rows)
    assert {
        (row.doc_id, match.item_id): match.similarity
        for row in flagged_rows
        for match in row.matches
    } == expected
    assert all(row.contaminated == bool(row.matches) for row in flagged_rows)


def test_detects_items_regardless_of_leak_frequency_and_formatting(spark):
    item = generate_words("leak", 25)
    rows = [
        (doc_id, " ".join(generate_words(doc_id, 3) + item)) for doc_id in range(300)
    ]
    rows += [
        (300, "a b c “" + ",\n".join(item).upper() + "”"),
        (301, "a b c 东京是日本的首都吗"),
        (302, "single"),
    ]
    items = [
        (5, " ".join(item)),
        (4, " ".join(item)),
        (None, "东京是日本的首都吗？"),
        (6, None),
        (7, ""),
        (8, "single"),
    ]
    flagged_rows = (
        flag_contamination(
            make_materialized_df(spark, rows),
            make_materialized_df(spark, items, ITEMS_SCHEMA),
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.matches for row in flagged_rows] == [[(1.0, 4, 3, 28)]] * 301 + [
        [(1.0, None, 3, 12)],
        [],
    ]


def test_shared_boilerplate_emits_one_passage_per_document_and_still_seeds_a_match(
    spark, monkeypatch
):
    phrase = generate_words("stock phrase", 12)
    questions = [generate_words(f"question {i}", 24) for i in range(200)]
    # Every second word is replaced, so this copy's only seed matches come from the shared phrase.
    edited_copy = [word if i % 2 else "changed" for i, word in enumerate(questions[7])]
    rows = [
        (doc_id, " ".join(phrase + generate_words(doc_id, 40))) for doc_id in range(150)
    ] + [(150, " ".join(phrase + edited_copy))]
    items = [
        (item_id, " ".join(phrase + question))
        for item_id, question in enumerate(questions)
    ]
    original_passages = decontamination._passages
    passage_dfs = []
    monkeypatch.setattr(
        decontamination,
        "_passages",
        lambda *args: passage_dfs.append(original_passages(*args)) or passage_dfs[0],
    )
    monkeypatch.setattr(decontamination, "_LANE_WORDS", 1000)

    contaminated_df = flag_contamination(
        make_materialized_df(spark, rows),
        make_materialized_df(spark, items, ITEMS_SCHEMA),
    ).filter("contaminated")
    assert contaminated_df.select("doc_id", "matches.item_id").collect() == [(150, [7])]
    bucket_sizes = [
        row["count"] for row in passage_dfs[0].groupBy("lane").count().collect()
    ]
    assert sum(bucket_sizes) == len(rows) and max(bucket_sizes) < len(rows) / 4


def test_empty_benchmark_flags_no_documents(spark):
    assert (
        flag_contamination(
            make_materialized_df(spark, make_edge_case_rows()),
            make_materialized_df(spark, [], ITEMS_SCHEMA),
        )
        .filter("contaminated")
        .isEmpty()
    )
