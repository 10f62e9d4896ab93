"""Vectorized word tokenization and n-gram hashing for batches of texts, using NumPy."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Limits the text per slice so that per-token arrays stay in the tens of megabytes.
_SLICE_BYTES = 2 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. Text ``i`` has the ``vocabulary`` indices ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return two independent 64-bit hashes per vocabulary entry, with shape ``(2, len(vocabulary))``."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return (
            np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, entries)), "<u8")
            .reshape(-1, 2)
            .T
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(
            np.arange(len(self.bounds) - 1, dtype=np.int32), np.diff(self.bounds)
        )

    def ngram_starts(self, size: int) -> np.ndarray:
        """Return the start positions of all n-grams of ``size`` tokens that do not cross a text boundary."""
        text_ends = np.repeat(self.bounds[1:], np.diff(self.bounds))
        return np.flatnonzero(np.arange(size, len(self.codes) + size) <= text_ends)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace (space, and tab through carriage return). Texts must not be null."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy()
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def chain_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. Order matters, and ``first`` is truncated to the length of ``second``."""
    mixed = first[: len(second)] * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed *= _HASH_MULTIPLIER
    mixed += second
    return mixed


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` token hashes, doubling the window length per step until it is reached."""
    length = 1
    while length < size:
        step = min(length, size - length)
        hashes = chain_hashes(hashes, hashes[step:])
        length += step
    return hashes


def iter_batch_slices(texts: pa.Array, row_bytes: int = 0) -> Iterator[slice]:
    """Yield consecutive row slices with a bounded amount of text, counting ``row_bytes`` of overhead per row."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy() + row_bytes, dtype=np.int64)
        // _SLICE_BYTES
    )
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def binary_to_matrix(values: pa.Array, dtype: type, width: int) -> np.ndarray:
    """Decode binary values into a matrix, where each value holds one row of ``width`` numbers."""
    return np.frombuffer(
        b"".join(values.to_numpy(zero_copy_only=False)), dtype
    ).reshape(-1, width)
