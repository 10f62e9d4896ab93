"""Detect exact and edited copies of benchmark items in training documents using seed-and-extend alignment.

A seed is the shortest n-gram at a given position in an item whose words are jointly rare enough, based on
corpus-wide word counts. Rarity comes from the word counts rather than the n-gram's own count, so an item stays
detectable however often it has leaked. Seeds are the join key between items and candidate passages, and each
candidate is scored with Smith-Waterman alignment.

Items are hash-partitioned into shards of bounded size (the ``shelf`` column). A passage is shuffled to a shard once,
however many of the shard's items share a seed with it, so a phrase common to many items and many documents never
produces a row per item-document pair.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    floor,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from patchloom.llm.documents import join_results, row_key, text_key, sanitized_text
from patchloom.llm.floods import deduplicate_hot_keys
from patchloom.llm.words import (
    TokenizedTexts,
    chain_hashes,
    iter_batch_slices,
    split_words,
)
from patchloom.sources.scratch import materialize, materialize_with_count

MATCH, MISMATCH, GAP = 2, -1, -1
# An n-gram of this length is a seed regardless of rarity, so a verbatim run of this many words is always found.
_MAX_SEED_WORDS = 6
_COUNT_TABLE_SIZE = 1 << 17
_FILTER_BITS_PER_SEED = 512
_MAX_FILTER_BITS = 1 << 28
_PASSAGES_PER_ROW = 256
# Salt each shard's passages into groups (``lane``) of about this many words to spread a hot item across tasks.
_LANE_WORDS = 1 << 18
_MATCH_SCHEMA = (
    "key binary, item binary, similarity double, match_start long, match_end long"
)


def _tokenize_and_hash(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return lowercase alphanumeric tokens and their hashes. Han and kana text is tokenized per character."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pN\pM\s]+", " "
    )
    words = split_words(
        pc.replace_substring_regex(
            normalized, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
        )
    )
    return words, words.hashes()[0][words.codes]


def _iter_tokenized_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts, np.ndarray]]:
    for batch in batches:
        for row_slice in iter_batch_slices(batch["text"]):
            yield batch[row_slice], *_tokenize_and_hash(batch["text"][row_slice])


def _iter_ngram_hashes(hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    ngrams = hashes
    for length in range(2, _MAX_SEED_WORDS + 1):
        ngrams = chain_hashes(ngrams, hashes[length - 1 :])
        yield length, ngrams.view(np.int64)


def _locate_ngrams(
    batch: pa.RecordBatch,
    words: TokenizedTexts,
    ngrams: np.ndarray,
    starts: np.ndarray,
    length: int,
) -> pa.RecordBatch:
    """Return the n-grams at ``starts`` with their position and their text's key and word count.

    N-grams that cross a text boundary are dropped.
    """
    row_indices = np.searchsorted(words.bounds, starts, "right") - 1
    columns = {
        "key": batch["key"].take(row_indices),
        "seed": ngrams[starts],
        "position": starts - words.bounds[row_indices],
        "words": np.diff(words.bounds)[row_indices].astype(np.int64),
    }
    return pa.record_batch(columns).filter(
        starts + length <= words.bounds[row_indices + 1]
    )


def _compute_word_surprisal(texts: DataFrame) -> Broadcast:
    """Broadcast each word's surprisal in bits, estimated from corpus-wide counts in a fixed-size hash table."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_COUNT_TABLE_SIZE, np.int64)
        for _, _, hashes in _iter_tokenized_slices(batches):
            np.add.at(counts, hashes % _COUNT_TABLE_SIZE, 1)
        yield pa.record_batch(
            {"slot": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        texts.mapInArrow(count_words, "slot long, count long")
        .groupBy("slot")
        .sum("count")
        .toArrow()
    )
    counts = np.ones(_COUNT_TABLE_SIZE)
    counts[totals[0].to_numpy()] += totals[1].to_numpy()
    return texts.sparkSession.sparkContext.broadcast(np.log2(counts.sum() / counts))


def _generate_seeds(
    batch: pa.RecordBatch,
    words: TokenizedTexts,
    hashes: np.ndarray,
    surprisal: np.ndarray,
    seed_bits: float,
) -> Iterator[pa.RecordBatch]:
    word_bits = ngram_bits = surprisal[hashes % _COUNT_TABLE_SIZE]
    needs_seed = np.ones(len(hashes), bool)
    for length, ngrams in _iter_ngram_hashes(hashes):
        ngram_bits = ngram_bits[:-1] + word_bits[length - 1 :]
        is_seed = needs_seed[:-1] & (
            (ngram_bits >= seed_bits) | (length == _MAX_SEED_WORDS)
        )
        needs_seed = needs_seed[:-1] & ~is_seed
        yield _locate_ngrams(batch, words, ngrams, np.flatnonzero(is_seed), length)


def _seeds(items: DataFrame, surprisal: Broadcast, seed_bits: float) -> DataFrame:
    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokenized_slice in _iter_tokenized_slices(batches):
            yield from _generate_seeds(*tokenized_slice, surprisal.value, seed_bits)

    return items.select("key", "text").mapInArrow(
        extract_seeds, "key binary, seed long, position long, words long"
    )


def _build_seed_bloom_filter(seeds: DataFrame, count: int) -> Broadcast:
    """Build and broadcast a Bloom filter of the seeds, capped at 32 MiB.

    With too many seeds, more false positives reach the join, but there are never false negatives.
    """
    num_bits = min(_MAX_FILTER_BITS, _FILTER_BITS_PER_SEED << count.bit_length())
    bits = seeds.selectExpr(
        f"explode(array(seed & {num_bits - 1}, shiftright(seed, 32) & {num_bits - 1})) AS bit"
    )
    bitmasks = (
        bits.groupBy(expr("bit div 64"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, "<i8")
    bitset[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(bitset.view(np.uint8))


def _find_seed_hits(texts: DataFrame, seed_filter: Broadcast) -> DataFrame:
    def is_bit_set(values: np.ndarray) -> np.ndarray:
        bitset = seed_filter.value
        return (
            bitset[values >> 3 & len(bitset) - 1] >> (values.astype(np.uint8) & 7) & 1
        ).view(bool)

    def probe_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words, hashes in _iter_tokenized_slices(batches):
            for length, ngrams in _iter_ngram_hashes(hashes):
                starts = np.flatnonzero(is_bit_set(ngrams))
                yield _locate_ngrams(
                    batch,
                    words,
                    ngrams,
                    starts[is_bit_set(ngrams[starts] >> 32)],
                    length,
                ).drop_columns("words")

    return texts.mapInArrow(probe_filter, "key binary, seed long, position long")


def _find_candidate_spans(
    hits: DataFrame, seeds: DataFrame, shard_id: Column
) -> DataFrame:
    """Return the disjoint spans that could contain an item, per document and shard, each with its seed ``hits``."""
    seed_extents = seeds.groupBy("seed", shard_id.alias("shelf")).agg(
        expr("max(position + words) AS before"),
        expr("max(2 * words - position) AS after"),
    )
    span_window = Window.partitionBy("key", "shelf").orderBy(
        "start", "position", "seed"
    )
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        hits.join(materialize(seed_extents), "seed")
        .withColumns(
            {
                "start": expr("greatest(0, position - before)"),
                "end": expr("position + after"),
            }
        )
        .withColumn("opens", col("start") > prev_max_end)
        .withColumn("span", count_if("opens").over(span_window))
        .groupBy("key", "shelf", "span")
        .agg(
            expr("min(start) AS start"),
            expr("max(end) AS end"),
            expr("collect_set((seed, position)) AS hits"),
        )
    )


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open ranges ``[start, end)`` into one index array."""
    lengths = ends - starts
    return np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(lengths.sum())


def _passages(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the spans with their normalized words as ``text``. A document is tokenized once per chunk of spans."""
    span_columns = ["key", "shelf", "lane", "start", "end", "hits"]

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, (vocabulary, codes, bounds), _ in _iter_tokenized_slices(batches):
            row_indices = batch["spans"].value_parent_indices().to_numpy()
            span_batch = pa.RecordBatch.from_struct_array(batch["spans"].flatten())
            starts = bounds[row_indices] + span_batch["start"].to_numpy()
            ends = np.minimum(
                bounds[row_indices] + span_batch["end"].to_numpy(),
                bounds[row_indices + 1],
            )
            words = vocabulary.take(codes[_concat_ranges(starts, ends)])
            word_lists = pa.ListArray.from_arrays(
                np.append(0, np.cumsum(ends - starts)), words
            )
            yield span_batch.append_column(
                "text", pc.binary_join(word_lists, pa.scalar(" ", words.type))
            )

    row_number = F.row_number().over(Window.partitionBy("key").orderBy("shelf", "span"))
    span_chunks = spans.withColumn(
        "part", floor(row_number / _PASSAGES_PER_ROW)
    ).groupBy("key", "part")
    joined = texts.join(
        span_chunks.agg(collect_list(struct(*span_columns)).alias("spans")), "key"
    )
    return joined.mapInArrow(
        extract_passages, spans.select(*span_columns).schema.add("text", "string")
    )


def _find_best_alignment_end(
    item: np.ndarray, passage: np.ndarray
) -> tuple[int, int, int]:
    gap_penalties = GAP * np.arange(len(passage) + 1)
    scores = np.zeros_like(gap_penalties)
    best = (0, 0, 0)
    for row, word in enumerate(item, 1):
        scores[1:] = np.maximum(
            scores[:-1] + np.where(passage == word, MATCH, MISMATCH), scores[1:] + GAP
        )
        # Gaps that skip passage words reduce to a running maximum once the cumulative gap penalty is subtracted.
        scores = (
            np.maximum.accumulate(np.maximum(scores, 0) - gap_penalties) + gap_penalties
        )
        if scores[column := scores.argmax()] > best[0]:
            best = int(scores[column]), row, int(column)
    return best


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the Smith-Waterman score of two word sequences and the best alignment's start and end in ``passage``."""
    score, item_end, end = _find_best_alignment_end(item, passage)
    return (
        score,
        end - _find_best_alignment_end(item[:item_end][::-1], passage[:end][::-1])[2],
        end,
    )


class _ShardIndex:
    """Inverted index from seeds to the benchmark items of one shard."""

    def __init__(
        self, texts: pa.Array, surprisal: np.ndarray, seed_bits: float, threshold: float
    ):
        self._words, hashes = _tokenize_and_hash(texts)
        seed_batches = _generate_seeds(
            pa.record_batch({"key": np.arange(len(texts))}),
            self._words,
            hashes,
            surprisal,
            seed_bits,
        )
        seeds = pa.Table.from_batches(seed_batches).sort_by("seed")
        self._seeds, self._holders, self._positions = (
            seeds[name].to_numpy() for name in ("seed", "key", "position")
        )
        lengths = np.diff(self._words.bounds)
        self._needed = np.ceil(
            MATCH
            * np.maximum(threshold * lengths, np.minimum(lengths, _MAX_SEED_WORDS))
        )

    def encode(self, passages: pa.Array) -> list[np.ndarray]:
        """Encode each passage as token ids in the items' vocabulary. Out-of-vocabulary words share one extra id."""
        words = split_words(passages)
        item_vocabulary = self._words.vocabulary
        token_ids = (
            pc.index_in(words.vocabulary, item_vocabulary)
            .fill_null(len(item_vocabulary))
            .to_numpy()
        )
        return np.split(token_ids[words.codes], words.bounds[1:-1])

    def _reachable(self, items: np.ndarray, passage: np.ndarray) -> np.ndarray:
        """Return the items that could reach their minimum score, using word overlap with the passage as an upper bound."""
        in_passage = np.zeros(len(self._words.vocabulary) + 1, bool)
        in_passage[passage] = True
        starts = self._words.bounds[items]
        ends = self._words.bounds[items + 1]
        overlap = in_passage[self._words.codes[_concat_ranges(starts, ends)]]
        offsets = np.cumsum(ends - starts) - (ends - starts)
        return items[MATCH * np.add.reduceat(overlap, offsets) >= self._needed[items]]

    def matches(
        self, passage: np.ndarray, start: int, hits: list[dict]
    ) -> Iterator[tuple[int, float, int, int]]:
        """Yield ``(item, similarity, match_start, match_end)`` for a passage at word offset ``start`` of its document."""
        positions_by_seed = defaultdict(list)
        for hit in hits:
            positions_by_seed[hit["seed"]].append(hit["position"])
        postings = _concat_ranges(
            *(
                self._seeds.searchsorted(list(positions_by_seed), side)
                for side in ("left", "right")
            )
        )
        candidate_items = self._holders[postings]
        for item in self._reachable(np.unique(candidate_items), passage).tolist():
            words, item_postings = (
                self._words.codes[slice(*self._words.bounds[item : item + 2])],
                postings[candidate_items == item],
            )
            seed_diagonals = [
                np.subtract(positions_by_seed[seed], pos)
                for seed, pos in zip(
                    self._seeds[item_postings], self._positions[item_postings]
                )
            ]
            diagonals = np.unique(np.concatenate(seed_diagonals))
            for band in np.split(
                diagonals, np.flatnonzero(np.diff(diagonals // len(words))) + 1
            ):
                offset = max(0, int(band[0]) - len(words))
                window = passage[offset - start : band[-1] + 2 * len(words) - start]
                if len(self._reachable(np.array([item]), window)):
                    score, match_start, match_end = align(words, window)
                    if score >= self._needed[item]:
                        yield item, score / MATCH / len(
                            words
                        ), offset + match_start, offset + match_end


def _align_candidates(
    texts: DataFrame,
    spans: DataFrame,
    items: DataFrame,
    surprisal: Broadcast,
    seed_bits: float,
    threshold: float,
) -> DataFrame:
    def align_group(passages: pa.Table, shard_items: pa.Table) -> pa.Table:
        results = []
        if len(passages):
            index = _ShardIndex(
                shard_items["text"].combine_chunks(),
                surprisal.value,
                seed_bits,
                threshold,
            )
            item_keys = shard_items["key"].to_pylist()
            encoded = index.encode(passages["text"].combine_chunks())
            for passage, row in zip(
                encoded, passages.select(["key", "start", "hits"]).to_pylist()
            ):
                matches = index.matches(passage, row["start"], row["hits"])
                results += [
                    (row["key"], item_keys[item], *match) for item, *match in matches
                ]
        return pa.Table.from_struct_array(pa.array(results, arrow_match_type))

    arrow_match_type = to_arrow_type(StructType.fromDDL(_MATCH_SCHEMA))
    salt_counts = materialize(
        spans.groupBy("shelf").agg(
            expr(f"ceil(sum(end - start) / {_LANE_WORDS}) AS lanes")
        )
    )
    passages = _passages(
        texts,
        spans.join(salt_counts, "shelf").withColumn(
            "lane", expr("pmod(hash(key, span), lanes)")
        ),
    )
    salted_items = items.join(salt_counts, "shelf").selectExpr(
        "shelf", "explode(sequence(0L, lanes - 1)) AS lane", "key", "text"
    )
    return (
        passages.groupBy("shelf", "lane")
        .cogroup(salted_items.groupBy("shelf", "lane"))
        .applyInArrow(align_group, _MATCH_SCHEMA)
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.5,
    seed_bits: float = 26,
    shelf_bytes: int = 1 << 20,
) -> DataFrame:
    """Add a ``contaminated`` flag and the ``matches`` against ``benchmark`` (``item_id``, ``text``), best first.

    Case and punctuation are ignored. A matching word scores 2; a substitution, insertion or deletion costs 1. Each
    match holds the ``item_id``, the ``similarity`` (its score as a fraction of a verbatim copy's, at least
    ``threshold``), and the word offsets ``match_start`` and ``match_end``. Each item is listed once per document.
    ``seed_bits`` is the surprisal a seed needs; lower values detect more heavily edited copies at the cost of more
    alignments. ``shelf_bytes`` is the approximate size of the items held by one task and does not affect the result.

    A match must score at least as much as six matching words, so a shorter item must appear in full, and an item of
    one word or a few common words never matches. A single alignment must reach the threshold, so an item whose parts
    were reordered is detected only if one part reaches it alone.

    Items with identical text are deduplicated to the smallest id. Matches with equal similarity are ordered by
    descending item id, and ties between matches of the same item go to the last one. Document ids may be null or
    duplicated, and duplicate rows get identical results. Null and empty texts match nothing, and long texts are not
    truncated. An empty input returns no rows, and an empty benchmark flags nothing.
    """
    deduplicated = deduplicate_hot_keys(docs.select("doc_id", "text"), shelf_bytes)
    texts = deduplicated.select(row_key().alias("key"), sanitized_text().alias("text"))
    items_by_text = benchmark.groupBy(
        text_key().alias("key"), sanitized_text().alias("text")
    )
    items, item_bytes = materialize_with_count(
        items_by_text.agg(expr("min(item_id) item_id")), F.sum(octet_length("text"))
    )
    shard_id = pmod(xxhash64("key"), lit(math.ceil((item_bytes or 1) / shelf_bytes)))
    surprisal = _compute_word_surprisal(docs.select(sanitized_text().alias("text")))
    seeds, seed_count = materialize_with_count(
        _seeds(items, surprisal, seed_bits), F.count("*")
    )
    spans = materialize(
        _find_candidate_spans(
            _find_seed_hits(texts, _build_seed_bloom_filter(seeds, seed_count)),
            seeds,
            shard_id,
        )
    )
    matches = (
        _align_candidates(
            texts,
            spans,
            items.withColumn("shelf", shard_id),
            surprisal,
            seed_bits,
            threshold,
        )
        .join(items.selectExpr("key AS item", "item_id"), "item")
        .groupBy("key", "item")
        .agg(
            F.max(struct("similarity", "item_id", "match_start", "match_end")).alias(
                "match"
            )
        )
        .groupBy("key")
        .agg(sort_array(collect_list("match"), asc=False).alias("matches"))
    )
    flagged = join_results(docs, row_key(), materialize(matches))
    return flagged.withColumns(
        {"contaminated": isnotnull("matches"), "matches": coalesce("matches", array())}
    )
