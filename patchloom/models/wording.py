"""Predict a vulnerability's base score and weakness class (CWE) from its text."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    col,
    concat_ws,
    greatest,
    least,
    lit,
    mode,
    percentile_approx,
)

from patchloom.functions.scores import MAX_SCORE, MIN_SCORE, max_valid_score
from patchloom.functions.text import TEXT_FIELDS, distinct_words, concat_entry_text
from patchloom.models.naive_bayes import fit_naive_bayes, predict_naive_bayes
from patchloom.models.training import HELD_OUT_PREFIX, TrainTestSplit, report_metrics
from patchloom.schema import SCORES
from patchloom.sources.scratch import create_scratch_folder, overwrite_table
from patchloom.sources.tables import load_latest_copies


def estimate_scores(
    bulletins: DataFrame, output_dir: str, held_out_prefix: str = HELD_OUT_PREFIX
) -> DataFrame:
    """Fit a ridge regression on words and CWE, and predict an ``estimated_score`` for each held-out entry.

    Writes ``model``, ``predictions`` and ``metrics``, which compares the held-out mean absolute error with a
    baseline that always predicts the training median.
    """
    tokens = array_append(
        distinct_words(concat_entry_text()), concat_ws("=", lit("weakness"), "CWE.ID")
    )
    split = TrainTestSplit(
        bulletins, max_valid_score(col(f"{SCORES}.BaseScore")), tokens, held_out_prefix
    )
    regression = LinearRegression(
        solver="l-bfgs", maxIter=25, tol=1e-3, **split.penalty(30)
    )
    if model := split.fit(regression, output_dir):
        scored = model.transform(split.held_out)
    else:
        scored = split.held_out.withColumn(
            "prediction", lit((MIN_SCORE + MAX_SCORE) / 2)
        )
    clipped_score = greatest(lit(MIN_SCORE), least("prediction", lit(MAX_SCORE))).alias(
        "estimated_score"
    )
    predictions = overwrite_table(
        scored.select(
            "doc_id", "entry_index", col("label").alias("base_score"), clipped_score
        ),
        f"{output_dir}/predictions",
    )

    median = split.training.agg(percentile_approx("label", 0.5)).scalar()
    metrics = predictions.withColumn("median", median).selectExpr(
        "count(base_score) AS labelled",
        "avg(abs(estimated_score - base_score)) AS mean_absolute_error",
        "avg(abs(median - base_score)) AS baseline_error",
    )
    report_metrics(metrics, output_dir)
    return predictions


def score_estimation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate base scores from text, so that unscored vulnerabilities can also be ranked."""
    bulletins = load_latest_copies(
        spark, data_dir, (*TEXT_FIELDS, "CWE.ID", f"{SCORES}.BaseScore")
    )
    return estimate_scores(
        bulletins, output_dir or create_scratch_folder(spark, "score-estimation")
    )


def classify_weaknesses(
    bulletins: DataFrame, output_dir: str, held_out_prefix: str = HELD_OUT_PREFIX
) -> DataFrame:
    """Fit naive Bayes on the words in the title and notes, and assign each held-out entry a ``predicted_cwe_id``.

    Writes ``model``, ``predictions`` and ``metrics``, which compares the held-out accuracy with a baseline that
    always predicts the most frequent training class.
    """
    split = TrainTestSplit(
        bulletins, col("CWE.ID"), distinct_words(concat_entry_text()), held_out_prefix
    )
    held_out = split.held_out.withColumnRenamed("label", "cwe_id")
    if split.training_rows:
        model = fit_naive_bayes(split.training, f"{output_dir}/model")
        scored = predict_naive_bayes(
            model, held_out, ["doc_id", "entry_index", "cwe_id"]
        )
        scored = scored.withColumnRenamed("prediction", "predicted_cwe_id")
    else:
        scored = held_out.withColumn("predicted_cwe_id", lit(None).cast("string"))
    predictions = overwrite_table(
        scored.select("doc_id", "entry_index", "cwe_id", "predicted_cwe_id"),
        f"{output_dir}/predictions",
    )

    majority_class = split.training.agg(mode("label", deterministic=True)).scalar()
    metrics = predictions.withColumn("commonest", majority_class).selectExpr(
        "count(cwe_id) AS labelled",
        "avg(int(predicted_cwe_id = cwe_id)) AS accuracy",
        "avg(int(commonest = cwe_id)) AS baseline_accuracy",
    )
    report_metrics(metrics, output_dir)
    return predictions


def weakness_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the weakness class from the title and notes, to impute it where publishers omitted it."""
    bulletins = load_latest_copies(spark, data_dir, (*TEXT_FIELDS, "CWE.ID"))
    return classify_weaknesses(
        bulletins, output_dir or create_scratch_folder(spark, "weakness")
    )
