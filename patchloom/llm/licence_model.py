"""Licence classifier: multinomial logistic regression on unigrams and bigrams, with a calibrated unknown class.

It is trained with Spark ML on synthetic examples generated from built-in templates, so its size depends on the
templates rather than on any corpus. Every fifth template is held out entirely, and only those are used for calibration.
"""

import json
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import add
from random import Random
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_remove,
    col,
    collect_set,
    concat,
    exp,
    explode,
    expr,
    from_json,
    greatest,
    inline,
    lit,
    log,
    lower,
    regexp_extract_all,
    replace,
    size,
    split,
)

from patchloom.llm import licence_texts as texts
from patchloom.sources.scratch import materialize

FAMILIES = list(texts.NAMES)
# Sentinel tokens that mark the start and end of a paragraph.
START, END = "<", ">"
_NUM_VARIANTS = 12
_NEGATED_FRACTION = 0.4
# Placeholder for out-of-vocabulary words. A licence name surrounded only by such words is not a licence grant.
_OOV_TOKEN = "xxx"
_BARE_NAME_TEMPLATES = 6 * [f"{_OOV_TOKEN} {{}} {_OOV_TOKEN}", f"{_OOV_TOKEN} {{}}"]
_TEMPERATURES = [0.5, 0.7, 0.85, 1.0, 1.2, 1.5, 2.0]
_UNKNOWN_SHIFTS = [-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0]


class Calibration(NamedTuple):
    """Logit calibration parameters, and the calibrated classifier's metrics on the held-out templates."""

    temperature: float
    unknown_shift: float
    log_loss: float
    accuracy: float
    confidence: float


class LicenceModel(NamedTuple):
    """Calibrated ``intercepts`` and per-``ngram`` ``weights`` for each of ``FAMILIES``. The first is the unknown class."""

    intercepts: list[float]
    weights: DataFrame
    calibration: Calibration


def create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``. Unlike ``createDataFrame``, this starts no Python worker on the executors."""
    json_df = spark.range(1, numPartitions=1).select(
        explode(array(lit(json.dumps(rows)))).alias("rows")
    )
    return materialize(
        json_df.select(inline(from_json("rows", f"array<struct<{schema}>>")))
    )


def words(paragraph: Column | str) -> Column:
    """Tokenize a paragraph into lowercase words between ``START`` and ``END``.

    Normalizes "licence" to "license" and drops numbers and "the".
    """
    normalized = replace(lower(paragraph), lit("licence"), lit("license"))
    tokens = array_remove(regexp_extract_all(normalized, lit(r"cc0|\p{L}+"), 0), "the")
    return concat(lit([START]), tokens, lit([END]))


def ngrams(column_name: str) -> Column:
    """Return the distinct unigrams and bigrams of a token column produced by :func:`words`."""
    bigrams = f"transform(slice({column_name}, 2, size({column_name})), (word, at) -> concat({column_name}[at], ' ', word))"
    return array_distinct(concat(col(column_name), expr(bigrams)))


def log_softmax_at(logits: Sequence[Column], target_logit: Column) -> Column:
    """Return the log-softmax of ``target_logit``, which is one of ``logits``."""
    max_logit = greatest(*logits)
    return (
        target_logit
        - max_logit
        - log(reduce(add, (exp(logit - max_logit) for logit in logits)))
    )


def _add_context(sentence: str, family: str, rng: Random) -> str:
    headings = [
        heading
        for heading in texts.HEADINGS
        if family != texts.UNKNOWN or "reserved" not in heading
    ]
    return (
        f"{rng.choice(headings)} {sentence.strip()} {rng.choice(texts.ENDINGS)}".strip()
    )


def _generate_phrasings(family: str, rng: Random) -> Iterator[tuple[int, str, str]]:
    """Yield every template for one licence name as ``(index within its template group, granted family, template)``."""
    verbs = [f"{verb} {rng.choice(texts.LINKING_PHRASES)}" for verb in texts.VERBS]
    sentences = [(index, family, tag) for index, tag in enumerate(texts.TAGS)]
    sentences += [
        (index, texts.UNKNOWN, mention) for index, mention in enumerate(texts.MENTIONS)
    ]
    sentences += [(0, texts.UNKNOWN, template) for template in _BARE_NAME_TEMPLATES]
    for index, grant in (*enumerate(verbs), *enumerate(texts.GRANTS)):
        subject = rng.choice(texts.SUBJECTS)
        sentences.append((index, family, f"{subject} {grant}"))
        if rng.random() < _NEGATED_FRACTION:
            sentences.append(
                (
                    index,
                    texts.UNKNOWN,
                    f"{subject} {rng.choice(texts.NEGATIONS)} {grant}",
                )
            )
    yield from (
        (index, label, _add_context(text, label, rng))
        for index, label, text in sentences
    )
    yield from ((index, family, title) for index, title in enumerate(texts.TITLES))


def generate_examples() -> Iterator[tuple[bool, str, str]]:
    """Yield synthetic examples as ``(held_out, family, text)``. Passages are augmented with random word dropout."""
    rng = Random(0)

    def generate_variants(sentence: str) -> Iterator[str]:
        tokens = sentence.split()
        for variant in range(_NUM_VARIANTS):
            yield " ".join(
                word
                for word in tokens
                if len(tokens) < 6 or rng.random() >= variant / 100
            )

    for family, names in (*texts.NAMES.items(), (texts.UNKNOWN, texts.GENERIC_NAMES)):
        for name in names:
            yield from (
                (index % 5 == 4, label, text.format(name))
                for index, label, text in _generate_phrasings(family, rng)
            )
    for family, passages in texts.PASSAGES.items():
        for passage in 2 * passages:
            yield from (
                (False, family, _add_context(text, family, rng))
                for text in generate_variants(passage)
            )
    for index, sentence in enumerate(texts.OTHER_SENTENCES):
        yield from (
            (index % 5 == 4, texts.UNKNOWN, text)
            for text in generate_variants(sentence)
        )


def _fit_calibration(held_out: DataFrame) -> Calibration:
    """Grid-search the temperature and unknown-class shift that minimize log loss on the held-out examples."""
    odds_expr = "transform(raw, (logit, class) -> exp(logit / temperature + if(class = 0, shift, 0)))"
    grid = (
        held_out.select("label", vector_to_array("rawPrediction").alias("raw"))
        .withColumn("temperature", explode(lit(_TEMPERATURES)))
        .withColumn("shift", explode(lit(_UNKNOWN_SHIFTS)))
        .withColumn("odds", expr(odds_expr))
        .selectExpr(
            "*",
            "aggregate(odds, 0D, (sum, own) -> sum + own) AS total",
            "array_max(odds) AS top",
        )
    )
    metrics = [
        "-avg(log(odds[label] / total)) AS loss",
        "avg(int(odds[label] = top))",
        "avg(top / total)",
    ]
    return Calibration(
        *grid.groupBy("temperature", "shift")
        .agg(*map(expr, metrics))
        .orderBy("loss")
        .first()
    )


def fit_licence_model(spark: SparkSession) -> LicenceModel:
    """Fit the classifier on four fifths of the templates and calibrate it on the rest."""
    rows = [
        {"held_out": held_out, "label": FAMILIES.index(family), "text": text}
        for held_out, family, text in generate_examples()
    ]
    stop_words = lit([*texts.FUNCTION_WORDS, START, END])
    known_ngrams = F.filter(ngrams("words"), lambda ngram: ~ngram.contains(_OOV_TOKEN))
    informative_ngrams = F.filter(
        known_ngrams,
        lambda ngram: size(array_except(split(ngram, " "), stop_words)) > 0,
    )
    examples = create_literal_df(
        spark, rows, "held_out: boolean, label: int, text: string"
    )
    examples = materialize(
        examples.withColumn("words", words("text")).select(
            "held_out", "label", informative_ngrams.alias("ngrams")
        )
    )
    examples = examples.coalesce(1)
    vocabulary = sorted(
        examples.filter("NOT held_out")
        .select(explode("ngrams"))
        .agg(collect_set("col"))
        .first()[0]
    )
    vectors = CountVectorizerModel.from_vocabulary(
        vocabulary, "ngrams", "features"
    ).transform(examples)
    regression = LogisticRegression(
        family="multinomial", regParam=5e-5, standardization=False, maxIter=40
    )
    model = regression.fit(vectors.filter("NOT held_out"))
    calibration = _fit_calibration(model.transform(vectors.filter("held_out")))

    intercepts = (model.interceptVector.toArray() / calibration.temperature).tolist()
    coefficients = (
        (model.coefficientMatrix.toArray().T / calibration.temperature)
        .round(4)
        .tolist()
    )
    rows = [
        {"ngram": ngram, "weights": ngram_weights}
        for ngram, ngram_weights in zip(vocabulary, coefficients)
    ]
    weights = create_literal_df(
        spark, rows, "ngram: string, weights: array<decimal(8, 4)>"
    )
    return LicenceModel(
        [intercepts[0] + calibration.unknown_shift, *intercepts[1:]],
        weights,
        calibration,
    )
