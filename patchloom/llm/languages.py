"""Language identification using error-correcting output codes over character n-grams.

Each language has a codeword, and each bit is predicted by its own logistic regression. Decoding is loss-weighted
(Escalera, Pujol and Radeva, 2008): each bit's loss is weighted by its classifier's reliability on that language.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, posexplode
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from patchloom.llm.documents import add_fields, share, sanitized_text
from patchloom.llm.training import (
    sample_examples,
    to_code_points,
    hash_ngrams_to_buckets,
)

UNDETERMINED = "und"
_LONGEST_NGRAM, _SLOT_BITS = 4, 15
_EXCERPT_CHARS = 40
_NUM_VIEWS = 2
_HOLDOUT_INTERVAL = 5
_EPOCHS, _FIRST_RATE = 3, 4.0
_FEATURE_DTYPE = np.dtype([("slot", np.uint16), ("value", np.float16)])
_RESULT_SCHEMA = "lang_pred string, score double, runner_up string, ambiguous boolean"


class LanguageModel(NamedTuple):
    """``codewords`` and ``reliability`` have one row per language; ``weights`` has one row per n-gram hash bucket."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray


def codewords(num_languages: int) -> np.ndarray:
    """Build well-separated -1/+1 codewords: an exhaustive code for up to seven languages, else the best random code."""
    if num_languages <= 7:
        splits = np.arange(1, max(2, 2**num_languages // 2))
        return (splits >> np.arange(num_languages)[:, None] & 1) * 2.0 - 1
    candidates = np.random.default_rng(0).choice(
        [-1.0, 1.0], (16, num_languages, math.ceil(10 * math.log2(num_languages)))
    )
    return min(candidates, key=lambda codebook: np.triu(codebook @ codebook.T, 1).max())


def _extract_features(text: str) -> np.ndarray:
    """Return the square roots of the lowercased text's n-gram counts as a sparse, L2-normalized vector."""
    ngrams = hash_ngrams_to_buckets(
        to_code_points(f" {text.lower()} "), _LONGEST_NGRAM, _SLOT_BITS
    )
    buckets, counts = np.unique(np.concatenate(list(ngrams)), return_counts=True)
    features = np.empty(len(buckets), _FEATURE_DTYPE)
    features["slot"], features["value"] = buckets, np.sqrt(counts / counts.sum())
    return features


def _compute_margins(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return features["value"].astype(np.float32) @ weights.take(features["slot"], axis=0)


def _fit_bit_classifiers(examples: list[np.ndarray], bits: np.ndarray) -> np.ndarray:
    """Fit one logistic regression per column of ``bits`` with stochastic gradient descent."""
    weights = np.zeros((1 << _SLOT_BITS, bits.shape[1]), np.float32)
    for step, learning_rate in enumerate(
        np.linspace(_FIRST_RATE, 0, _EPOCHS * len(examples), endpoint=False)
    ):
        features = examples[step % len(examples)]
        targets = bits[step % len(examples)]
        error = (targets - np.tanh(_compute_margins(features, weights) / 2)) / 2
        weights[features["slot"]] += np.outer(features["value"], learning_rate * error)
    return weights


def _estimate_reliability(
    examples: list[np.ndarray], classes: np.ndarray, codebook: np.ndarray
) -> np.ndarray:
    """Estimate each language's bit weights from the per-bit accuracy of a trial fit on held-out documents."""
    is_held_out = np.zeros(len(examples), bool)
    for language in range(len(codebook)):
        language_rows = np.flatnonzero(classes == language)
        is_held_out[language_rows] = (
            np.arange(len(language_rows)) // _NUM_VIEWS + 1
        ) % _HOLDOUT_INTERVAL == 0
    trial_weights = _fit_bit_classifiers(
        [examples[row] for row in np.flatnonzero(~is_held_out)],
        codebook[classes[~is_held_out]],
    )
    correct_counts = np.ones_like(codebook)
    for row in np.flatnonzero(is_held_out):
        correct_counts[classes[row]] += (
            _compute_margins(examples[row], trial_weights) * codebook[classes[row]] > 0
        )
    return correct_counts / correct_counts.sum(axis=1, keepdims=True)


def fit_language_model(docs: DataFrame, max_examples: int = 4096) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of up to ``max_examples`` documents, balanced across languages.

    Examples are sampled by hash, and their number bounds both the training cost and the model size. Each is used in
    full and as a short excerpt, so that short texts are recognised too. Duplicates count once. Rows with a null
    language or no letters are ignored. Bit reliability is measured on every fifth example of each language, held out
    from a trial fit; a language with fewer than five examples gets uniform bit weights.
    """
    labelled = docs.where(sanitized_text().rlike(r"\p{L}")).selectExpr(
        "xxhash64(text) AS key", "lang AS label", "text"
    )
    sampled = sample_examples(labelled.drop("text"), max_examples, balanced=True)

    @arrow_udf("array<binary>")
    def vectorize(texts: pa.Array) -> pa.Array:
        views = (
            (text, text[len(text) // 2 :][:_EXCERPT_CHARS]) for text in map(str, texts)
        )
        return pa.array(
            [[_extract_features(view).tobytes() for view in pair] for pair in views],
            pa.list_(pa.binary()),
        )

    training_table = (
        labelled.join(sampled, ["key", "label"])
        .dropDuplicates(["key", "label"])
        .select(
            "key",
            "label",
            posexplode(vectorize(sanitized_text())).alias("view", "features"),
        )
        .toArrow()
        .sort_by([(name, "ascending") for name in ("key", "label", "view")])
    )
    examples = [
        np.frombuffer(value, _FEATURE_DTYPE)
        for value in training_table["features"].to_pylist()
    ]
    languages, classes = np.unique(
        training_table["label"].to_numpy(), return_inverse=True
    )
    codebook = codewords(len(languages))
    weights = _fit_bit_classifiers(examples, codebook[classes])
    return LanguageModel(
        languages.tolist(),
        codebook,
        weights,
        _estimate_reliability(examples, classes, codebook),
    )


def decode(margins: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Return each language's probability, derived from the weighted logistic loss of ``margins`` against its codeword."""
    losses = (model.reliability * np.logaddexp(0, -model.codewords * margins)).sum(
        axis=1
    )
    # Two codewords differ in about half of their bits, so twice the loss difference is a mean log-odds.
    odds = np.exp(2 * (losses.min() - losses))
    return odds / odds.sum()


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.2
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, the ``runner_up`` language and an ``ambiguous`` flag.

    A prediction is ambiguous if its score exceeds the runner-up's by less than ``min_lead``. Only ``text`` is read,
    and no shuffle is needed. Ties are broken alphabetically. Texts that are null or have no letters, and all texts if
    the model has no languages, are labelled ``und`` with score 0 and flagged as ambiguous. Long texts are not
    truncated, and duplicate rows get identical results. An empty input returns no rows.
    """
    broadcast_model = share(docs, model)
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    arrow_result_type = to_arrow_type(result_schema)

    def predict(text: str) -> tuple[str, float, str | None, bool]:
        languages = [*broadcast_model.value.languages, None]
        if len(languages) == 1 or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, None, True
        scores = np.append(
            decode(
                _compute_margins(
                    _extract_features(text), broadcast_model.value.weights
                ),
                broadcast_model.value,
            ),
            0,
        )
        best, runner_up = np.argsort(-scores, kind="stable")[:2]
        return (
            languages[best],
            scores[best],
            languages[runner_up],
            scores[best] - scores[runner_up] < min_lead,
        )

    @arrow_udf(result_schema)
    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array([predict(text.as_py()) for text in texts], arrow_result_type)

    return add_fields(
        docs, predict_batch.asNondeterministic()(sanitized_text()), result_schema.names
    )
