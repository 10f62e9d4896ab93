"""Tests for sequence packing: all token IDs are preserved and padding is low."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from patchloom.llm.byte_bpe import Encoder
from patchloom.llm.packing import (
    assemble_sequences,
    pack_balanced_windows,
    partition_by_differencing,
    pack_documents,
)
from patchloom.llm.queries import resolve_tokenizer_path
from tests.llm.corpora import make_edge_case_rows, make_materialized_df, text

TEXT_FRAGMENTS = [
    *"  \n\t\x1c\x85  　.,'s7é漢🙂",
    " the",
    " étoile.",
    "'ll",
    " Ab,",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    return Encoder(resolve_tokenizer_path(request.param)), Tokenizer.from_file(
        resolve_tokenizer_path(request.param)
    )


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=30
        ).map("".join)
    )
)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, reference_tokenizer = encoders
    expected = [
        reference_tokenizer.encode(value, add_special_tokens=False).ids
        for value in texts
    ]
    assert [
        ids.tolist()
        for ids in encoder.encode(pa.array(["before", *texts], pa.string())[1:])
    ] == expected


@pytest.mark.parametrize("count", [1, 2, 3, 7, 30])
def test_differencing_matches_naive_implementation(count):
    # Sample from a wide range to avoid ties, which the two implementations could break differently.
    sizes = Random(count).sample(range(1, 10**12), 80)
    partitions = [[size] + [0] * (count - 1) for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: max(loads) - min(loads))
        ascending = sorted(partitions.pop())
        descending = sorted(partitions.pop(), reverse=True)
        partitions.append([*map(sum, zip(ascending, descending))])
    assert sorted(
        load for load, _ in partition_by_differencing(sizes, count)
    ) == sorted(partitions[0])


def test_differencing_matches_textbook_examples():
    assert sorted(
        load for load, _ in partition_by_differencing([8, 7, 6, 5, 4], 2)
    ) == [14, 16]
    assert sorted(
        load for load, _ in partition_by_differencing([8, 7, 6, 5, 4], 3)
    ) == [8, 11, 11]


def test_window_count_increases_when_capacity_is_exceeded():
    assert len(pack_balanced_windows([8, 7, 6, 5, 4], 16)) == 2
    assert len(pack_balanced_windows([8, 7, 6, 5, 4], 15)) == 3


@given(st.lists(st.integers(1, 20), max_size=60))
def test_each_item_is_packed_once_within_window_capacity(sizes):
    windows = pack_balanced_windows(sizes, 20)
    assert sorted(item for items in windows for item in items) == list(
        range(len(sizes))
    )
    assert all(0 < sum(sizes[item] for item in items) <= 20 for items in windows)


def test_documents_round_trip_through_packed_sequences(spark):
    rng = Random(2)
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    rows = [
        (doc_id, text(doc_id, int(rng.lognormvariate(5, 1)))) for doc_id in range(400)
    ] + make_edge_case_rows()
    rows.append((500, " the" * 1023))
    packed_df = pack_documents(
        make_materialized_df(spark, rows), path, pool_bytes=400_000
    )
    pieces = packed_df.orderBy("sequence_id", "offset").collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }

    sequence_lengths = defaultdict(int)
    actual = Counter()
    for piece in pieces:
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
        ids = sequences[piece.sequence_id][piece.offset :][: piece.length].tolist()
        actual.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(ids, piece.start)
        )
    tokenizer = Tokenizer.from_file(path)
    encoded = [
        (doc_id, [*tokenizer.encode(value or "", add_special_tokens=False).ids, 0])
        for doc_id, value in rows
    ]
    assert actual == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )
    assert max(sequence_lengths.values()) == 1024
    assert sum(sequence_lengths.values()) > 0.98 * 1024 * len(sequence_lengths)

    reordered_df = pack_documents(
        make_materialized_df(spark, rows[::-1]), path, pool_bytes=400_000
    )
    assert reordered_df.orderBy("sequence_id", "offset").collect() == pieces
