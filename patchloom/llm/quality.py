"""Document quality scoring with weighted k-nearest neighbours in a latent semantic analysis (LSA) space."""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from patchloom.llm.documents import share, sanitized_text
from patchloom.llm.training import (
    sample_examples,
    to_code_points,
    hash_ngrams_to_buckets,
)
from patchloom.llm.words import (
    ngram_hashes,
    iter_batch_slices,
    split_words,
    binary_to_matrix,
)

_WORD_SLOTS, _SHAPE_BITS, _STEPS = 512, 9, 16
_NUM_FEATURES = _WORD_SLOTS + (1 << _SHAPE_BITS) + 3 * _STEPS
_POWER_ITERATIONS = 8
_BLOCK_ROWS = 64
# Same-language texts have cosine similarities near 1. This exponent lets a few close examples outweigh many far ones.
SIMILARITY_EXPONENT = 24
# Similarities that differ by less than this are treated as tied.
_TIE_TOLERANCE = 1e-9


class QualityModel(NamedTuple):
    """A k-NN model. ``projection`` weights terms and maps them to LSA space; ``neighbours`` holds the examples."""

    projection: np.ndarray
    neighbours: np.ndarray
    labels: np.ndarray


def _build_char_shape_table() -> np.ndarray:
    """Map code points to shape ids: one per non-alphanumeric ASCII character, otherwise one per Unicode category."""
    characters = map(chr, range(1 << 16))
    shapes = [
        c if c.isascii() and not c.isalnum() else unicodedata.category(c)
        for c in characters
    ]
    return np.unique(shapes, return_inverse=True)[1].astype(np.uint8)


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def _soft_bin(value: float) -> np.ndarray:
    """Encode a value in [0, 1] as Gaussian weights over adjacent bins, so that close values get similar features."""
    return np.exp(-np.square(np.arange(_STEPS) - min(value, 1) * (_STEPS - 1)) / 4)


def _duplicate_ratio(values: np.ndarray) -> float:
    return np.count_nonzero(np.diff(np.sort(values)) == 0) / max(1, len(values))


def _iter_term_vectors(
    texts: pa.Array, shape_table: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield blocks of square-root term frequencies for words, character shapes, and binned length and repetition."""
    for batch_slice in iter_batch_slices(texts, row_bytes=_NUM_FEATURES):
        words = split_words(texts[batch_slice])
        vectors = np.zeros(
            (batch_slice.stop - batch_slice.start, _NUM_FEATURES), np.float16
        )
        word_hashes = np.split(words.hashes()[0][words.codes], words.bounds[1:])
        for vector, text, hashes in zip(vectors, texts[batch_slice], word_hashes):
            *_, trigrams = hash_ngrams_to_buckets(
                shape_table.take(to_code_points(f"\n{text}\n"), mode="clip"),
                3,
                _SHAPE_BITS,
            )
            scalar_features = np.log2(1 + len(hashes)) / _STEPS, *(
                _duplicate_ratio(ngram_hashes(hashes, n)) for n in (1, 3)
            )
            feature_groups = (
                np.bincount(
                    (hashes % _WORD_SLOTS).view(np.int64), minlength=_WORD_SLOTS
                ),
                np.bincount(trigrams, minlength=1 << _SHAPE_BITS),
                np.concatenate([_soft_bin(value) for value in scalar_features]),
            )
            vector[:] = np.concatenate(
                [np.sqrt(counts / max(1, counts.sum())) for counts in feature_groups]
            )
        yield vectors


def _fit_lsa_projection(term_matrix: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the IDF weights times the leading right singular vectors, computed by subspace iteration."""
    idf = 1 + np.log(
        (1 + len(term_matrix)) / (1 + np.count_nonzero(term_matrix, axis=0))
    )
    gram = (term_matrix.T @ term_matrix) * np.outer(idf, idf)
    basis = np.random.default_rng(0).normal(size=(_NUM_FEATURES, dimensions))
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(gram @ basis)[0]
    return idf[:, None] * basis


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8192, dimensions: int = 48
) -> QualityModel:
    """Fit an LSA k-NN model on up to ``max_examples`` documents that have ``labels`` (``doc_id``, ``label`` 0 or 1).

    Examples are sampled by hash, and their count bounds both training cost and model size. Null ids and labels are
    ignored. A document with both labels votes for both. If several texts share an id, only one is used.
    """
    matched_labels = labels.join(docs, "doc_id", "left_semi").selectExpr(
        "doc_id AS key", "label"
    )
    sampled_labels = sample_examples(matched_labels, max_examples, balanced=False)
    shape_table = _build_char_shape_table()

    @arrow_udf("binary")
    def vectorize(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                row.tobytes()
                for block in _iter_term_vectors(texts, shape_table)
                for row in block
            ],
            pa.binary(),
        )

    examples = (
        docs.select(col("doc_id").alias("key"), "text")
        .join(sampled_labels, "key")
        .groupBy("key", "label")
        .agg(F.min(vectorize(sanitized_text())).alias("terms"))
        .toArrow()
        .sort_by([("key", "ascending"), ("label", "ascending")])
    )
    term_matrix = binary_to_matrix(
        examples["terms"].combine_chunks(), np.float16, _NUM_FEATURES
    ).astype(np.float32)
    projection = _fit_lsa_projection(term_matrix, dimensions)
    return QualityModel(
        projection,
        _l2_normalize(term_matrix @ projection),
        examples["label"].to_numpy().astype(float),
    )


def predict_knn_scores(
    embeddings: np.ndarray, model: QualityModel, neighbours: int
) -> np.ndarray:
    """Return the mean label of each unit vector's nearest examples, weighted by a power of their cosine similarity."""
    if not len(model.labels):
        return np.full(len(embeddings), 0.5)
    similarities = embeddings @ model.neighbours.T
    kth = max(0, len(model.labels) - neighbours)
    rows, neighbour_indices = np.nonzero(
        similarities >= np.partition(similarities, kth)[:, kth, None] - _TIE_TOLERANCE
    )
    weights = (
        np.maximum(similarities[rows, neighbour_indices], _TIE_TOLERANCE)
        ** SIMILARITY_EXPONENT
    )
    return np.bincount(rows, weights * model.labels[neighbour_indices]) / np.bincount(
        rows, weights
    )


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 15, threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 if ``score >= threshold`` and 0 otherwise.

    Each text is compared with every example in the broadcast model, one block at a time and without a shuffle.
    Examples tied with the last of the ``neighbours`` also vote. Only the text column is used; null is scored as an
    empty string. A very long text is scored in full, and duplicate rows get identical scores. A model with no
    examples scores 0.5. Empty input returns no rows.
    """
    broadcast_model = share(docs, model)
    shape_table = _build_char_shape_table()

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        embeddings = np.concatenate(
            [
                _l2_normalize(block @ broadcast_model.value.projection)
                for block in _iter_term_vectors(texts, shape_table)
            ]
        )
        blocks = np.split(embeddings, range(_BLOCK_ROWS, len(embeddings), _BLOCK_ROWS))
        return pa.array(
            np.concatenate(
                [
                    predict_knn_scores(block, broadcast_model.value, neighbours)
                    for block in blocks
                ]
            )
        )

    # Mark the UDF nondeterministic so that a downstream filter does not make Spark evaluate it twice.
    scored_docs = docs.withColumn(
        "score", score_texts.asNondeterministic()(sanitized_text())
    )
    return scored_docs.withColumn("predicted", (col("score") >= threshold).cast("int"))
