"""Test collocation mining against a brute-force reference that counts and scores every phrase."""

import re
from collections import Counter, defaultdict
from random import Random

import pytest

from patchloom.llm import collocations
from patchloom.llm.collocations import mine_collocations
from tests.builders import to_multiset
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_words,
    make_materialized_df,
    add_conflicting_columns,
)

DOCS_WITH_LANG_SCHEMA = "doc_id long, text string, lang string"


def brute_force_collocations(rows, top, min_count, max_words):
    counts_by_lang = defaultdict(Counter)
    for _, doc_text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (doc_text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for size in range(1, max_words + 1):
                counts_by_lang["und" if lang is None else lang].update(
                    zip(*(words[i:] for i in range(size)))
                )
    for lang, counts in counts_by_lang.items():
        total_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        candidates = {
            p: count for p, count in counts.items() if len(p) > 1 and count >= min_count
        }
        subsumed = set()
        scored = []
        for phrase, count in candidates.items():
            subphrases = {
                phrase[start:stop]
                for stop in range(len(phrase) + 1)
                for start in range(stop)
            } - {phrase}
            subsumed.update(
                subphrase
                for subphrase in subphrases
                if 100 * count >= 50 * counts[subphrase]
            )
        for phrase in candidates.keys() - subsumed:
            splits = [
                (counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))
            ]
            score, _, split = min(
                (10**6 * counts[phrase] ** 2 // (split[0] * split[1]), k, split)
                for k, split in enumerate(splits)
            )
            scored.append((-score, -counts[phrase], " ".join(phrase), *split))
        for rank, (score, count, phrase, left_count, right_count) in enumerate(
            sorted(scored)[:top], 1
        ):
            yield lang, rank, phrase, -count, left_count, right_count, total_words, -score


def make_collocation_rows():
    """Build rows mixing common words with idioms of two to five words at widely varying frequencies."""
    rng = Random(8)
    common_words = generate_words("common", 25)
    idioms = [" ".join(generate_words(i, 2 + i % 4)) for i in range(40)] + [
        "La LA la la",
        "É é",
        "x\x00 \x1c",
    ]
    idioms += [f"{word} {idiom}" for word, idiom in zip(common_words, idioms)] + [
        idiom.split()[0] for idiom in idioms[::3]
    ]
    choices = common_words * 3 + idioms + list(".,;:!?\n\r\x0b\x0c\t")
    weights = [rng.random() ** 2 for _ in choices]
    langs = ["en", "en", "en", "de", None, "und", "fr"]
    rows = [
        (doc_id, " ".join(rng.choices(choices, weights, k=40)), langs[doc_id % 7])
        for doc_id in range(280)
    ]
    rows += [
        (1, ". ".join(f"tie{i} \U0001f600{i}. ￮{i} tied{i}" for i in range(30)), "ties")
    ] * 4
    return rows + [
        (doc_id, doc_text, "odd") for doc_id, doc_text in make_edge_case_rows()
    ]


@pytest.mark.parametrize("top, max_words", [(7, 3), (2000, 3), (5, 4), (9, 2)])
def test_matches_brute_force(spark, top, max_words):
    rows = make_collocation_rows()
    docs = add_conflicting_columns(
        make_materialized_df(spark, rows, DOCS_WITH_LANG_SCHEMA)
    ).selectExpr("*", "1 AS salt", "2 AS phrase", "3 AS a")
    assert to_multiset(mine_collocations(docs, top, 4, max_words)) == Counter(
        brute_force_collocations(rows, top, 4, max_words)
    )


def test_saturated_bitmap_is_lossless_and_cutoff_drops_until_top_k_is_filled(
    spark, monkeypatch
):
    monkeypatch.setattr(collocations, "_MOST_BITS", 64)
    subsuming_phrases = [f"the p{i} q{i}" for i in range(12)]
    rows = [
        (
            1,
            ". ".join(
                [*subsuming_phrases, "weak pair", "weak", "weak", "pair", "pair"]
            ),
            "en",
        )
    ] * 4
    assert to_multiset(
        mine_collocations(
            make_materialized_df(spark, rows, DOCS_WITH_LANG_SCHEMA), 2, 4
        )
    ) == Counter(brute_force_collocations(rows, 2, 4, 3))


def test_prunes_prefixes_with_low_score_bounds(spark, monkeypatch):
    count_dfs = []
    original_count = collocations._count
    monkeypatch.setattr(
        collocations,
        "_count",
        lambda *args: count_dfs.append(original_count(*args)) or count_dfs[-1],
    )
    rng = Random(9)
    common_words = generate_words("common", 8)
    rows = [
        (
            doc_id,
            " ".join(rng.choices(common_words, k=300))
            + ". a1 a2. b1 b2. c1 c2 c3. d1 d2",
            "en",
        )
        for doc_id in range(40)
    ]
    assert to_multiset(
        mine_collocations(
            make_materialized_df(spark, rows, DOCS_WITH_LANG_SCHEMA), 2, 4
        )
    ) == Counter(brute_force_collocations(rows, 2, 4, 3))
    assert len(count_dfs) == 2 and count_dfs[1].count() < 8**3 / 10


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [("en", "x", 10**15 + 1), ("en", "y", 10**15), ("en", "x y", 10**15)]
    counts_df = make_materialized_df(spark, rows, "lang string, phrase string, a long")
    assert (
        collocations._score_phrases(counts_df.filter("phrase = 'x y'"), counts_df)
        .first()
        .score
        == 999_999
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None), (1, "", "en"), (2, "too rare", "en")]]
)
def test_returns_no_rows_without_candidates(spark, rows):
    assert (
        mine_collocations(
            make_materialized_df(spark, rows, DOCS_WITH_LANG_SCHEMA)
        ).collect()
        == []
    )
