"""Multinomial naive Bayes implemented with DataFrames.

The vocabulary stays distributed and need not fit in memory, but one value per class must fit in a single row.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    from_json,
    lit,
    log,
    log1p,
    sort_array,
    struct,
    to_json,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from patchloom.models.training import BIAS_TOKEN
from patchloom.sources.scratch import materialize, overwrite_table

# Additive smoothing: the pseudocount added to every (class, token) count.
SMOOTHING = 0.1


class NaiveBayesModel(NamedTuple):
    """A fitted naive Bayes model.

    Attributes:
        classes: One row per ``label``, with its index (``number``), its log ``prior``, and the log-likelihood of a
            token never observed in that class (``unseen``).
        tokens: One row per ``token``, with a sparse vector of its per-class log-likelihoods relative to ``unseen``
            (``gains``).
    """

    classes: DataFrame
    tokens: DataFrame


def _sparse_vector(size: int, entries: Column) -> Column:
    """Build a sparse vector from sorted (``number``, ``gain``) pairs, using a JSON round trip to avoid a Python UDF."""
    fields = {
        "type": lit(0),
        "size": lit(size),
        "indices": entries["number"],
        "values": entries["gain"],
    }
    vector = struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    return from_json(to_json(struct(vector)), StructType().add("vector", VectorUDT()))[
        "vector"
    ]


def fit_naive_bayes(train_df: DataFrame, model_dir: str) -> NaiveBayesModel:
    """Fit on each row's ``label`` and distinct ``tokens``, save to ``model_dir``, and return the saved model."""
    counts = materialize(
        train_df.selectExpr("label", "explode(tokens) AS token")
        .groupBy("label", "token")
        .count()
    )
    is_bias = col("token") == BIAS_TOKEN
    vocab_size = counts.agg(count_distinct("token")).scalar()
    class_totals = counts.groupBy("label").agg(
        F.max(when(is_bias, col("count"))), F.sum("count")
    )
    sorted_classes = class_totals.toDF("label", "rows", "tokens").agg(
        expr("sort_array(collect_list(struct(*))) AS listed")
    )
    unseen_log_prob = -log(col("class.tokens") / SMOOTHING + vocab_size)
    # The bias token occurs in every row, so its log-likelihood is folded into the prior.
    log_prior = log("class.rows") + log1p(col("class.rows") / SMOOTHING) + col("unseen")
    indexed = sorted_classes.selectExpr(
        "posexplode(listed) AS (number, class)"
    ).withColumn("unseen", unseen_log_prob)
    classes = overwrite_table(
        indexed.select("number", "class.label", log_prior.alias("prior"), "unseen"),
        f"{model_dir}/classes",
    )

    entry = struct("number", log1p(col("count") / SMOOTHING).alias("gain"))
    weights = _sparse_vector(classes.count(), sort_array(collect_list(entry))).alias(
        "gains"
    )
    tokens = (
        counts.filter(~is_bias).join(classes, "label").groupBy("token").agg(weights)
    )
    return NaiveBayesModel(classes, overwrite_table(tokens, f"{model_dir}/tokens"))


def join_token_weights(
    model: NaiveBayesModel, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each row's tokens to their weights, giving one row per known token regardless of the number of classes."""
    return df.select(*keys, explode("tokens").alias("token")).join(
        model.tokens, "token"
    )


def predict_naive_bayes(
    model: NaiveBayesModel, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each row's ``keys`` with the most likely label for its ``tokens`` as ``prediction``.

    Ties are broken by the smallest label. Out-of-vocabulary tokens are ignored.
    """
    zero_vector = _sparse_vector(
        model.classes.count(), array().cast("array<struct<number: int, gain: double>>")
    )
    token_weights = join_token_weights(model, df, keys).unionByName(
        df.select(*keys, zero_vector.alias("gains")), True
    )
    totals = token_weights.groupBy(*keys).agg(
        Summarizer.sum(col("gains")).alias("gains"), count("token").alias("known")
    )

    def class_loss(params: Column, weight: Column) -> Column:
        return struct(
            -F.round(params["prior"] + weight + col("known") * params["unseen"], 9),
            params["label"].alias("label"),
        )

    classes = model.classes.agg(expr("sort_array(collect_list(struct(*)))")).scalar()
    best_class = array_min(
        zip_with("classes", vector_to_array(col("gains")), class_loss)
    )
    return totals.withColumn("classes", classes).select(
        *keys, best_class["label"].alias("prediction")
    )
