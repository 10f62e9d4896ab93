"""Mine the top collocations of each language using best-first branch and bound.

Splitting a phrase that occurs ``a`` times into parts that occur ``l`` and ``r`` times scores ``a * a / (l * r)``, in
millionths, and a phrase's score is the minimum over its splits. No part is rarer than the phrase, so the phrase's
count divided by its first word's count is an upper *bound* on its score and on that of any phrase it is a prefix of.
This bound is admissible and never increases as a phrase grows.

Unigrams all have the maximum bound, so the first pass counts every bigram. After that, each language has a score
*cutoff* that is lowered iteratively. A pass counts only the one-word extensions of phrases whose bound meets the
cutoff. Once these are exhausted, every phrase scoring at or above the cutoff is known, ties included. A language
with enough such phrases left after filtering is complete, and the rest of its frontier is pruned.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    make_valid_utf8,
    split,
    xxhash64,
)

from patchloom.llm.documents import sanitized_text
from patchloom.llm.words import (
    TokenizedTexts,
    chain_hashes,
    ngram_hashes,
    iter_batch_slices,
    split_words,
)
from patchloom.operators.ordered import with_running_total
from patchloom.session import apply_default_settings
from patchloom.sources.scratch import materialize, materialize_with_count

SCORE_SCALE = 1_000_000
UNDETERMINED = "und"
_SEGMENT_DELIMITER = r"[.,;:!?\n-\r]"
_PHRASE_KEY = ["lang", "phrase"]
# Each pass stores its frontier in a bitmap of at most 16 MB. Collisions cause false positives, never false negatives.
_BITS_PER_PHRASE, _MOST_BITS = 256, 1 << 27
_RIGHT, _LEFT = 0, 1
# Partial aggregation fills a task's heap, so keep the buffered Arrow batches of text small.
_PASS_SPARK_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


class _Pieces(NamedTuple):
    """Tokenized texts, split into segments that phrases cannot span, with the source row index of each word."""

    words: TokenizedTexts
    rows: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> "_Pieces":
        segments = pc.split_pattern_regex(pc.ascii_lower(texts), _SEGMENT_DELIMITER)
        words = split_words(segments.flatten())
        return _Pieces(
            words, pc.list_parent_indices(segments).to_numpy()[words.owners()]
        )

    def slots(
        self, starts: np.ndarray, size: int, salts: np.ndarray, num_bits: int
    ) -> np.ndarray:
        """Return the bitmap offset of each phrase at ``starts``. A slot has two bits, one per extension side."""
        hashes = ngram_hashes(self.words.hashes()[0][self.words.codes], size)[starts]
        return (
            chain_hashes(hashes, salts[self.rows[starts]]) % np.uint64(num_bits // 2)
        ).astype(np.int64) * 2

    def extending(self, size: int, salts: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
        """Return the starts of the ``size``-word phrases that extend a flagged phrase by one word on its flagged side."""
        parent_starts = self.words.ngram_starts(size - 1)
        flags = np.zeros(len(self.rows), np.int64)
        slots = self.slots(parent_starts, size - 1, salts, 64 * len(bitmap))
        flags[parent_starts] = bitmap[slots >> 6] >> (slots & 63)
        starts = self.words.ngram_starts(size)
        return starts[(flags[starts] >> _RIGHT | flags[starts + 1] >> _LEFT) & 1 == 1]

    def tally(
        self, starts: np.ndarray, size: int, langs: pa.DictionaryArray
    ) -> pa.RecordBatch:
        """Count the phrases at ``starts``, grouped by language and phrase."""
        columns = [
            langs.indices.to_numpy()[self.rows[starts]],
            *(self.words.codes[starts + i] for i in range(size)),
        ]
        names = list(map(str, range(size + 1)))
        aggregated = (
            pa.table(columns, names)
            .group_by(names, use_threads=False)
            .aggregate([([], "count_all")])
        )
        lang, *codes, counts = (
            aggregated[name].combine_chunks() for name in (*names, "count_all")
        )
        words = [self.words.vocabulary.take(word_codes) for word_codes in codes] or [
            pa.repeat("", len(counts))
        ]
        phrases = pc.binary_join_element_wise(*words, pa.scalar(" ", words[0].type))
        return pa.record_batch(
            [langs.dictionary.take(lang), phrases, counts], [*_PHRASE_KEY, "a"]
        )


def _add_salt(df: DataFrame) -> DataFrame:
    return df.withColumn("salt", xxhash64("lang"))


def _build_bitmap(frontier: DataFrame, count: int) -> np.ndarray:
    """Build a bitmap with a bit set for each ``phrase`` and ``side`` in the frontier."""
    num_bits = min(_MOST_BITS, _BITS_PER_PHRASE * count)

    @arrow_udf("long")
    def compute_slots(phrases: pa.Array, salts: pa.Array) -> pa.Array:
        segments = _Pieces.of(phrases)
        slots = np.zeros(len(phrases), np.int64)
        sizes = np.diff(segments.words.bounds)
        for size in np.unique(sizes).tolist():
            starts = segments.words.bounds[:-1][sizes == size]
            slots[sizes == size] = segments.slots(
                starts, size, salts.to_numpy().view(np.uint64), num_bits
            )
        return pa.array(slots)

    set_bits = _add_salt(frontier).select(
        (compute_slots("phrase", "salt") + col("side")).alias("bit")
    )
    blocks = (
        set_bits.groupBy(expr("int(bit div 64)"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[blocks[0].to_numpy()] = blocks[1].to_numpy()
    return bitmap


def _count(
    texts: DataFrame,
    sizes: Sequence[int],
    min_count: int,
    bitmap: np.ndarray | None = None,
) -> DataFrame:
    """Return each frequent ``phrase`` of the given ``sizes`` that passes the bitmap filter, with its exact count ``a``.

    Makes one pass over the texts. The empty phrase (size 0) is counted once per word.
    """
    bitmap_broadcast = texts.sparkSession.sparkContext.broadcast(bitmap)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_batch_slices(batch["text"])
        ):
            segments = _Pieces.of(chunk["text"])
            salts = chunk["salt"].to_numpy().view(np.uint64)
            for size in sizes:
                flags = bitmap_broadcast.value
                starts = (
                    segments.words.ngram_starts(size)
                    if flags is None
                    else segments.extending(size, salts, flags)
                )
                yield segments.tally(starts, size, chunk["lang"].dictionary_encode())

    partial_counts = _add_salt(texts).mapInArrow(
        count_partition, "lang string, phrase string, a long"
    )
    applied_settings = apply_default_settings(texts.sparkSession, _PASS_SPARK_CONF)
    try:
        return materialize(
            partial_counts.groupBy(*_PHRASE_KEY)
            .agg(F.sum("a").alias("a"))
            .filter(col("a") >= min_count)
        )
    finally:
        for name in applied_settings:
            texts.sparkSession.conf.unset(name)


def _size() -> Column:
    return F.size(split("phrase", " "))


def _score_phrases(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the ``score``, ``l`` and ``r`` of each phrase's lowest-scoring split, and the ``bound`` on its extensions."""
    splits = phrases.withColumn("size", _size()).selectExpr(
        "*", "explode(sequence(1, size - 1)) AS cut"
    )
    for name, word_count_expr in (("l", "cut"), ("r", "cut - size")):
        splits = splits.withColumn(
            "part", expr(f"substring_index(phrase, ' ', {word_count_expr})")
        )
        splits = splits.join(counts.toDF("lang", "part", name), ["lang", "part"])
    a, left = (f"CAST({name} AS decimal(38, 0))" for name in ("a", "l"))
    min_split = expr(
        f"min(struct({a} * a * {SCORE_SCALE} div ({left} * r) AS score, cut, l, r)) AS lowest"
    )
    bound = expr(f"min({a} * {SCORE_SCALE} div l) AS bound")
    return materialize(
        splits.groupBy(*_PHRASE_KEY, "a")
        .agg(min_split, bound)
        .select(*_PHRASE_KEY, "a", "lowest.*", "bound")
    )


def _lower_cutoffs(candidates: DataFrame, cutoffs: DataFrame, depth: int) -> DataFrame:
    """Lower each ``cutoff`` until ``depth`` more candidates meet it, or to 0. The window has only one row per score."""
    histogram = (
        candidates.groupBy("lang", "score")
        .count()
        .join(cutoffs, "lang")
        .filter("score < cutoff")
    )
    running_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy(desc("score"))
    )
    eligible = (
        histogram.withColumn("reached", running_count)
        .filter(col("reached") >= depth)
        .select("lang", "score")
    )
    return (
        eligible.union(cutoffs.selectExpr("lang", "0L"))
        .groupBy("lang")
        .agg(F.max("score").alias("cutoff"))
    )


def _compute_frontier(
    candidates: DataFrame, cutoffs: DataFrame, max_words: int
) -> DataFrame:
    """Return each ``phrase`` and ``side`` whose extensions must be counted to finalize results at or above the cutoff.

    A prefix whose bound meets the cutoff is extended to the right, as are its suffixes, which supply the right-hand
    counts of the splits. If its score also meets the cutoff, it is extended to the left to check for subsumption.
    """
    extendable = (
        candidates.withColumn("size", _size())
        .join(cutoffs, "lang")
        .filter(f"size < {max_words}")
    )
    right_expr = f"transform(sequence(2, size), n -> struct(substring_index(phrase, ' ', -n) AS phrase, {_RIGHT} side))"
    left_expr = f"if(score >= cutoff, array(struct(phrase, {_LEFT} AS side)), array())"
    return extendable.filter("bound >= cutoff").selectExpr(
        "lang", f"inline(concat({right_expr}, {left_expr}))"
    )


def _extend_candidates(
    candidates: DataFrame, counts: DataFrame, cutoffs: DataFrame
) -> DataFrame:
    """Return the counted but unscored phrases that add one word to a prefix whose bound meets the cutoff."""
    prefixes = (
        candidates.join(cutoffs, "lang")
        .filter("bound >= cutoff")
        .selectExpr("lang", "phrase AS prefix")
    )
    unscored = counts.filter(_size() > 2).subtract(
        candidates.filter(_size() > 2).select(*counts.columns)
    )
    prefix = call_function("substring_index", col("phrase"), lit(" "), _size() - 1)
    return (
        unscored.withColumn("prefix", prefix)
        .join(prefixes, ["lang", "prefix"], "left_semi")
        .drop("prefix")
    )


def _drop_subsumed_phrases(
    candidates: DataFrame, counts: DataFrame, cutoffs: DataFrame, percent: int
) -> DataFrame:
    """Keep the candidates that meet the cutoff and are not subsumed. Checking one-word extensions is sufficient."""
    subphrases = expr(
        "array(substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size))"
    )
    extensions = (
        counts.withColumn("size", _size())
        .filter("size > 2")
        .select("lang", explode(subphrases).alias("phrase"), "a")
    )
    max_extension_counts = extensions.groupBy(*_PHRASE_KEY).agg(
        F.max("a").alias("within")
    )
    eligible = (
        candidates.join(cutoffs, "lang")
        .filter("score >= cutoff")
        .join(max_extension_counts, _PHRASE_KEY, "left")
    )
    return materialize(
        eligible.filter(f"within IS NULL OR 100 * within < {percent} * a")
    )


def mine_collocations(
    docs: DataFrame,
    top: int = 2000,
    min_count: int = 10,
    max_words: int = 3,
    subsumption_percent: int = 50,
) -> DataFrame:
    """Return the ``top`` phrases per ``lang``: ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Texts are ASCII-lowercased, split into segments at ``.,;:!?`` and line breaks, then split into words at spaces and
    tabs. ``n`` is the language's total word count. A candidate is an n-gram of 2 to ``max_words`` words that occurs at
    least ``min_count`` times within segments. It is dropped if a longer candidate contains it and has at least
    ``subsumption_percent`` of its count. Ties between splits go to the earliest, and ties between scores are broken by
    count descending, then phrase ascending.

    A null language is treated as ``und`` and a null text as empty. Texts are not truncated and rows are not
    deduplicated. Ids and other columns are ignored. An empty table or a language without candidates yields no rows.
    """
    if top < 1 or max_words < 2:
        raise ValueError("ask for at least one phrase, and allow it at least two words")
    lang = make_valid_utf8(coalesce("lang", lit(UNDETERMINED)))
    texts = docs.select(lang.alias("lang"), sanitized_text().alias("text"))
    counts = _count(texts, (0, 1, 2), min_count)
    totals = materialize(counts.filter("phrase = ''").selectExpr("lang", "a AS n"))
    candidates = _score_phrases(counts.filter(_size() == 2), counts)

    depth, expanded = 2 * top, None
    cutoffs = materialize(
        _lower_cutoffs(
            candidates,
            totals.selectExpr("lang", f"{SCORE_SCALE + 1}L AS cutoff"),
            depth,
        )
    )
    while True:
        # Each pass adds one word, so max_words - 2 passes exhaust the frontier above the cutoffs.
        for _ in range(max_words - 2):
            frontier = _compute_frontier(candidates, cutoffs, max_words)
            pending, num_pending = materialize_with_count(
                frontier.subtract(expanded) if expanded else frontier, F.count("*")
            )
            if num_pending:
                new_counts = _count(
                    texts,
                    range(3, max_words + 1),
                    min_count,
                    _build_bitmap(pending, num_pending),
                )
                counts = counts.union(new_counts)
                expanded = expanded.union(pending) if expanded else pending
            candidates = candidates.union(
                _score_phrases(_extend_candidates(candidates, counts, cutoffs), counts)
            )
        retained = _drop_subsumed_phrases(
            candidates, counts, cutoffs, subsumption_percent
        )
        progress = cutoffs.join(retained.groupBy("lang").count(), "lang", "left")
        is_incomplete = expr(f"cutoff > 0 AND zeroifnull(count) < {top}")
        progress, num_incomplete = materialize_with_count(
            progress, count_if(is_incomplete)
        )
        if not num_incomplete:
            break
        depth *= 4
        lowered_cutoffs = _lower_cutoffs(
            candidates, progress.filter(is_incomplete).drop("count"), depth
        )
        cutoffs = materialize(
            progress.filter(~is_incomplete).drop("count").union(lowered_cutoffs)
        )

    with_sort_keys = retained.selectExpr("*", "-score AS by_score", "-a AS by_count")
    ranked = with_running_total(
        with_sort_keys, ["lang"], ["by_score", "by_count", "phrase"], "a"
    )
    top_phrases = ranked.filter(col("position") <= top).join(totals, "lang")
    return top_phrases.selectExpr(
        "lang", "position AS rank", "phrase", "a", "l", "r", "n", "score"
    )
