"""Tests that chunked token counts match the reference tokenizers run on the full text."""

from collections import Counter
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from patchloom.llm import token_counts
from patchloom.llm.queries import resolve_tokenizer_path
from patchloom.llm.token_counts import count_tokens
from tests.llm.corpora import make_edge_case_rows, make_materialized_df, text


def count_tokens_with_library(path, rows):
    if path.endswith(".json"):
        tokenizer = Tokenizer.from_file(path)
        return Counter(
            (doc_id, len(tokenizer.encode(value or "", add_special_tokens=False)))
            for doc_id, value in rows
        )
    processor = SentencePieceProcessor(model_file=path)
    return Counter(
        (doc_id, len(processor.encode(value or ""))) for doc_id, value in rows
    )


def count_tokens_with_spark(spark, path, rows, **settings):
    counts_df = count_tokens(make_materialized_df(spark, rows), path, **settings)
    return Counter(map(tuple, counts_df.select("doc_id", "n_tokens").collect()))


@pytest.fixture
def overlaps_tried(monkeypatch):
    overlaps = []
    original_chunks = token_counts._chunks

    def spy_on_chunks(texts, size, overlap):
        overlaps.append(overlap)
        return original_chunks(texts, size, overlap)

    monkeypatch.setattr(token_counts, "_chunks", spy_on_chunks)
    return overlaps


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_pathological_texts_align_after_retrying_with_larger_overlap(
    spark, name, overlaps_tried
):
    rng = Random(3)
    fragments = [
        *"  \n'sa▁漢𝔸🙂12",
        "é",
        " the",
        "'ll",
        "<|endoftext|>",
        "<s>",
        " " * 40,
        "=" * 70,
    ]
    texts = ["".join(rng.choices(fragments, k=400)) for _ in range(20)]
    texts += [
        "b" + "a" * 3000,
        "x" + " " * 3001 + "y",
        "漢" * 900,
        *(text(n, 90)[:n] for n in range(200, 260)),
    ]
    rows = list(enumerate(texts * 2))
    path = resolve_tokenizer_path(name)
    assert count_tokens_with_spark(
        spark, path, rows, chunk_chars=201, overlap=48
    ) == count_tokens_with_library(path, rows)
    assert len(overlaps_tried) > 1


def test_prose_aligns_without_retry(spark, overlaps_tried):
    rows = [(1, text(1, 50_000))]
    path = resolve_tokenizer_path("piece_bpe_32k.model")
    assert count_tokens_with_spark(spark, path, rows) == count_tokens_with_library(
        path, rows
    )
    assert len(overlaps_tried) == 1


def test_edge_case_rows_match_reference_tokenizer(spark):
    path = resolve_tokenizer_path("piece_bpe_32k.model")
    assert count_tokens_with_spark(
        spark, path, make_edge_case_rows()
    ) == count_tokens_with_library(path, make_edge_case_rows())
