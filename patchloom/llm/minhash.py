"""MinHash signatures, sequential Bayesian candidate pruning, and exact Jaccard verification of shingle sets."""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patchloom.llm.words import TokenizedTexts, chain_hashes, ngram_hashes, split_words

NUM_HASHES = 256
_HASH_BATCH_SIZE = 32
_SHINGLE_BATCH_SIZE = 512


def _min_required_matches(
    num_compared: int, threshold: float, min_posterior: float
) -> int:
    """Return the fewest matches for which the posterior P(similarity >= ``threshold``) reaches ``min_posterior``.

    Under a uniform prior, the posterior after m matches out of n is the binomial CDF at m for n + 1 trials.
    """
    trials = num_compared + 1
    pmf = (
        math.comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
        for m in range(trials)
    )
    return next(
        (
            matches
            for matches, cdf in enumerate(accumulate(pmf))
            if cdf >= min_posterior
        ),
        num_compared,
    )


class MinHashMatcher:
    """Find texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    The ``miss_probability`` budget is split evenly between LSH banding, which uses the widest bands within its budget,
    and the Bayesian tests. Both can only cause false negatives, since every link is verified on the full shingle sets.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        threshold: float = 0.8,
        miss_probability: float = 1e-5,
    ):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie in (0, 1]"
            )
        self._size = shingle_words
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        miss_rates = {
            rows: (1 - threshold**rows) ** (NUM_HASHES // rows)
            for rows in range(1, NUM_HASHES + 1)
        }
        self.band_rows = max(
            (
                rows
                for rows, miss_rate in miss_rates.items()
                if miss_rate <= miss_probability / 2
            ),
            default=1,
        )
        self.bands = NUM_HASHES // self.band_rows
        batch_ends = range(_HASH_BATCH_SIZE, NUM_HASHES + 1, _HASH_BATCH_SIZE)
        self._tests = [
            (
                end,
                _min_required_matches(
                    end, threshold, miss_probability / 2 / len(batch_ends)
                ),
            )
            for end in batch_ends
        ]
        self._multipliers = (
            np.random.default_rng(0).integers(
                2**32, size=(2, NUM_HASHES // 2), dtype=np.uint32
            )
            | 1
        )

    def _words(self, texts: pa.Array) -> TokenizedTexts:
        """Lower-case and tokenize the texts, padding non-empty ones shorter than a shingle with a sentinel token."""
        vocabulary, codes, bounds = split_words(pc.ascii_lower(texts))
        word_counts = np.diff(bounds)
        pad_counts = np.where(
            word_counts > 0, np.maximum(0, self._size - word_counts), 0
        )
        return TokenizedTexts(
            pa.concat_arrays([vocabulary, pa.array([" "], vocabulary.type)]),
            np.insert(codes, np.repeat(bounds[1:], pad_counts), len(vocabulary)),
            bounds + np.append(0, np.cumsum(pad_counts)),
        )

    def _sets(
        self, tokens: TokenizedTexts, shingles: np.ndarray
    ) -> Iterator[np.ndarray]:
        for start, count in zip(
            tokens.bounds, np.maximum(0, np.diff(tokens.bounds) - self._size + 1)
        ):
            sorted_shingles = np.sort(shingles[start : start + count])
            yield np.append(
                sorted_shingles[:1],
                sorted_shingles[1:][sorted_shingles[1:] != sorted_shingles[:-1]],
            )

    def hashed_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes."""
        tokens = self._words(texts)
        return self._sets(
            tokens, ngram_hashes(tokens.hashes()[0][tokens.codes], self._size)
        )

    def reaches(self, size: int) -> np.ndarray:
        """Return the positional filter bounds for a set of ``size`` shingles.

        Entry i is the size of the largest set that can match if none of the first i shingles is shared. The array
        ends once no match is possible.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        return (
            np.arange(size, math.ceil(size * self._threshold) - 1, -1)
            * (numerator + denominator)
            // numerator
            - size
        )

    def sketches(self, texts: pa.Array) -> Iterator[tuple[int, bytes | None]]:
        """Yield each text's distinct shingle count and its signature of 16-bit values (None if it has no shingles)."""
        for shingles in self.hashed_sets(texts):
            hash_halves = shingles.view(np.uint32).reshape(-1, 2, 1)
            min_hashes = np.full_like(self._multipliers, 2**32 - 1)
            for start in range(0, len(hash_halves), _SHINGLE_BATCH_SIZE):
                min_hashes = np.minimum(
                    min_hashes,
                    (
                        hash_halves[start : start + _SHINGLE_BATCH_SIZE]
                        * self._multipliers
                    ).min(axis=0),
                )
            yield len(shingles), (
                (min_hashes ^ min_hashes >> 16).astype(np.uint16).tobytes()
                if len(shingles)
                else None
            )

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket hash per band for each signature."""
        banded = signatures[:, : self.bands * self.band_rows].reshape(
            len(signatures), self.bands, self.band_rows
        )
        return reduce(chain_hashes, banded.astype(np.uint64).transpose(2, 0, 1))

    def plausible(
        self, signature: np.ndarray, signatures: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the ``candidates`` (indices into ``signatures``) that pass every batch test against ``signature``."""
        matches = np.zeros(len(candidates), np.int64)
        for end, min_matches in self._tests:
            if not len(candidates):
                break
            matches += (
                signatures[candidates, end - _HASH_BATCH_SIZE : end]
                == signature[end - _HASH_BATCH_SIZE : end]
            ).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates

    def _numbered_sets(self, texts: pa.Array) -> tuple[list[np.ndarray], int]:
        """Return dictionary-encoded (collision-free) shingle sets and an exclusive upper bound on the shingle IDs."""
        tokens = self._words(texts)
        shingles = tokens.codes
        for offset in range(1, self._size):
            extended_ngrams = (
                shingles[:-1].astype(np.int64) * len(tokens.vocabulary)
                + tokens.codes[offset:]
            )
            shingles = pa.array(extended_ngrams).dictionary_encode().indices.to_numpy()
        return list(self._sets(tokens, shingles)), shingles.max(initial=0) + 1

    def spanning_links(
        self,
        texts: pa.Array,
        signatures: np.ndarray,
        sides: np.ndarray,
        components: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Yield enough edges to connect all similar texts on different ``sides``, given the existing ``components``."""
        shingle_sets, num_shingle_ids = self._numbered_sets(texts)
        is_shared = (
            np.bincount(np.concatenate(shingle_sets), minlength=num_shingle_ids) > 1
        )
        sizes, max_overlaps = np.array(
            [(len(shingles), is_shared[shingles].sum()) for shingles in shingle_sets]
        ).T
        buckets = self.buckets(signatures)
        in_current_set = np.zeros(num_shingle_ids, np.int32)
        components = components.copy()
        for row, shingles in enumerate(shingle_sets):
            can_match = self._enough(
                np.minimum(max_overlaps, max_overlaps[row]), sizes + sizes[row]
            )
            candidates = np.flatnonzero(
                can_match & (sides > sides[row]) & (components != components[row])
            )
            candidates = self.plausible(
                signatures[row],
                signatures,
                candidates[(buckets[candidates] == buckets[row]).any(axis=1)],
            )
            if not len(candidates):
                continue
            in_current_set[shingles] = 1
            overlap_flags = in_current_set[
                np.concatenate(
                    [shingle_sets[candidate] for candidate in candidates.tolist()]
                )
            ]
            in_current_set[shingles] = 0
            intersection_sizes = np.add.reduceat(
                overlap_flags, np.cumsum(sizes[candidates]) - sizes[candidates]
            )
            matched_rows = candidates[
                self._enough(intersection_sizes, sizes[candidates] + sizes[row])
            ]
            matched_components, first_indices = np.unique(
                components[matched_rows], return_index=True
            )
            components[np.isin(components, matched_components)] = components[row]
            yield from (
                (row, matched_row)
                for matched_row in matched_rows[first_indices].tolist()
            )

    def _enough(
        self, intersection_sizes: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        return (
            intersection_sizes * self._threshold.denominator
            >= (size_sums - intersection_sizes) * self._threshold.numerator
        )
