"""Exact token counting that splits very long texts into overlapping chunks and encodes them in parallel.

A chunk's encoding may be wrong near its boundaries. Adjacent chunks are therefore spliced after a *unit* that both
produced at the same offsets, which guarantees that the spliced encoding equals the encoding of the full text:

- For a SentencePiece BPE model, a unit is a token. The first merge to cross either boundary of that token in the full
  text would also have occurred in one of the two chunks, so no such merge exists.
- For a ``tokenizers`` file, a unit is a pre-token. The pre-tokenizer scans left to right, so two scans that align
  once stay aligned, and each pre-token is encoded independently.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    count_if,
    inline,
    isnull,
    length,
    min_by,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from patchloom.llm.documents import (
    add_fields,
    join_results,
    share,
    text_key,
    sanitized_text,
)
from patchloom.sources.scratch import materialize, materialize_with_count

# Normalizing a character never depends on text more than this many characters away.
_CONTEXT_CHARS = 32
_CHUNK_SCHEMA = "key binary, number long, start long, text string"
_ENCODED_SCHEMA = "n_tokens long, units array<struct<seam: long, start: long, end: long, surplus: long>>"


class _Units(NamedTuple):
    """Each unit's character offsets within a chunk, and the cumulative token count at its end."""

    n_tokens: int
    starts: np.ndarray
    ends: np.ndarray
    tokens_through: np.ndarray


class _SentencePieceTokenizer:
    def __init__(self, path: str):
        self._processor = SentencePieceProcessor(model_file=path)
        self.margin = _CONTEXT_CHARS

    def count(self, text: str) -> int:
        return len(self._processor.encode(text))

    def units(self, text: str) -> _Units:
        offsets = np.array(
            self._processor.encode_as_offset_mapping(text)["offsets"], np.int64
        ).reshape(-1, 2)
        # When an unknown character falls back to byte tokens, only the last one has a non-empty span.
        last_indices = np.flatnonzero(offsets[:, 0] < offsets[:, 1])
        return _Units(
            len(offsets),
            offsets[last_indices, 0],
            offsets[last_indices, 1],
            last_indices + 1,
        )


class _HuggingFaceTokenizer:
    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.margin = max(
            [_CONTEXT_CHARS, *(len(token.content) for token in added_tokens)]
        )

    def count(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    def units(self, text: str) -> _Units:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        offsets = np.array(encoding.offsets, np.int64).reshape(-1, 2)
        _, first_indices, counts = np.unique(
            encoding.word_ids, return_index=True, return_counts=True
        )
        return _Units(
            len(offsets),
            offsets[first_indices, 0],
            offsets[first_indices + counts - 1, 1],
            first_indices + counts,
        )


def _chunks(texts: DataFrame, size: int, overlap: int) -> DataFrame:
    """Split texts into chunks. Chunk ``n`` spans ``n * size`` to ``(n + 1) * size``, plus ``overlap`` on each side."""

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, value in zip(batch["key"].to_pylist(), batch["text"]):
                text = value.as_py()
                boundaries = range(0, max(1, len(text) - overlap), size)
                spans = [
                    (max(0, boundary - overlap), boundary + size + overlap)
                    for boundary in boundaries
                ]
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "key": key,
                            "number": chunk_index,
                            "start": start,
                            "text": text[start:end],
                        }
                        for chunk_index, (start, end) in enumerate(spans)
                    ]
                )

    # Deduplicate so identical texts are encoded once. The same shuffle distributes the chunks across the cluster.
    return texts.mapInArrow(split_into_chunks, _CHUNK_SCHEMA).distinct()


def _encode_chunks(
    chunks_df: DataFrame, tokenizer: Broadcast, size: int, overlap: int
) -> DataFrame:
    """Return each chunk's token count and its units near either boundary (``seam``).

    A unit's ``surplus`` is the number of the chunk's tokens that splicing after that unit would discard.
    """
    result_type = StructType.fromDDL(_ENCODED_SCHEMA)
    arrow_type = to_arrow_type(result_type)

    def encode_chunk(
        chunk_index: int, start: int, text: str
    ) -> tuple[int, list[tuple]]:
        n_tokens, starts, ends, cumulative_tokens = tokenizer.value.units(text)
        interior_units = np.flatnonzero(
            (starts >= tokenizer.value.margin)
            & (ends <= len(text) - tokenizer.value.margin)
        )
        units = []
        for boundary_index, surplus in (
            (chunk_index, cumulative_tokens),
            (chunk_index + 1, n_tokens - cumulative_tokens),
        ):
            boundary_units = interior_units[
                np.abs(start + starts[interior_units] - boundary_index * size) < overlap
            ]
            units += [
                (
                    boundary_index,
                    start + starts[unit],
                    start + ends[unit],
                    surplus[unit],
                )
                for unit in boundary_units
            ]
        return n_tokens, units

    @arrow_udf(result_type)
    def encode_batch(
        chunk_indices: pa.Array, starts: pa.Array, texts: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(
                encode_chunk,
                chunk_indices.to_pylist(),
                starts.to_pylist(),
                map(str, texts),
            ),
            arrow_type,
        )

    return chunks_df.select(
        "key", encode_batch("number", "start", "text").alias("chunk")
    ).select("key", "chunk.*")


def _merge_chunk_counts(encoded_df: DataFrame) -> DataFrame:
    """Return each text's ``n_tokens``, or null if any two adjacent chunks have no unit in common."""
    splices_df = (
        encoded_df.select("key", inline("units"))
        .groupBy("key", "seam", "start", "end")
        .agg(F.count("*").alias("sides"), F.sum("surplus").alias("surplus"))
        .where("sides = 2")
        .groupBy("key", "seam")
        .agg((-min_by("surplus", "start")).alias("n_tokens"))
    )
    partial_counts_df = encoded_df.selectExpr("key", "n_tokens", "1 AS parts").union(
        splices_df.selectExpr("key", "n_tokens", "-1")
    )
    return partial_counts_df.groupBy("key").agg(
        when(F.sum("parts") == 1, F.sum("n_tokens")).alias("n_tokens")
    )


def _count_in_chunks(
    texts: DataFrame, tokenizer: Broadcast, size: int, overlap: int
) -> DataFrame:
    """Count tokens by chunk, retrying unaligned texts with larger overlaps until, at worst, they fit in one chunk."""
    result_dfs, pending_df = [], texts
    while True:
        encoded_df = materialize(
            _encode_chunks(_chunks(pending_df, size, overlap), tokenizer, size, overlap)
        )
        counts_df, num_failures = materialize_with_count(
            _merge_chunk_counts(encoded_df), count_if(isnull("n_tokens"))
        )
        result_dfs.append(counts_df.dropna())
        if not num_failures:
            return reduce(DataFrame.union, result_dfs)
        pending_df = texts.join(counts_df.where(isnull("n_tokens")), "key", "left_semi")
        overlap *= 8
        size = max(size, 4 * overlap)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, chunk_chars: int = 1 << 15, overlap: int = 128
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text without added special tokens or truncation.

    ``tokenizer_file`` is a SentencePiece BPE ``.model`` or a ``tokenizers`` ``.json``; it only needs to exist on the
    driver. Texts of up to ``chunk_chars`` characters are counted without a shuffle. Longer texts are split into
    chunks that extend ``overlap`` characters into their neighbours. Neither setting affects the result.

    Null or empty text has zero tokens. Ids are ignored, and duplicate rows get the same count. Empty input returns
    no rows.
    """
    if not 0 < 2 * overlap <= chunk_chars:
        raise ValueError("the overlap must be positive and at most half a chunk")
    tokenizer = share(
        docs,
        (
            _HuggingFaceTokenizer(tokenizer_file)
            if tokenizer_file.endswith(".json")
            else _SentencePieceTokenizer(tokenizer_file)
        ),
    )

    @arrow_udf("long")
    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [tokenizer.value.count(text.as_py()) for text in texts], pa.int64()
        )

    needs_chunking = length(sanitized_text()) > chunk_chars
    long_docs_df = docs.where(needs_chunking)
    texts = long_docs_df.select(text_key().alias("key"), sanitized_text().alias("text"))
    short_docs_df = add_fields(
        docs.where(~needs_chunking),
        struct(count_batch(sanitized_text()).alias("n_tokens")),
        ["n_tokens"],
    )
    return short_docs_df.union(
        join_results(
            long_docs_df,
            text_key(),
            _count_in_chunks(texts, tokenizer, chunk_chars, overlap),
        )
    )
