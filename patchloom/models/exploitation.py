"""Predict which vulnerabilities will be exploited."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    concat_ws,
    count,
    expr,
    floor,
    lit,
    sequence,
    transform,
    when,
)

from patchloom.functions.lists import flatten_non_null, fill_missing_lists
from patchloom.functions.scores import max_valid_score
from patchloom.functions.text import normalized, lower_without_spaces, parse_yes_no_flag
from patchloom.models.training import HELD_OUT_PREFIX, TrainTestSplit, report_metrics
from patchloom.plans.listings import field_paths
from patchloom.schema import SCORES, THREAT_EXPLOIT_STATUS, THREAT_IMPACT, THREATS
from patchloom.sources.scratch import create_scratch_folder, overwrite_table
from patchloom.sources.tables import load_latest_copies

_FIELDS = (
    "CWE.ID",
    *field_paths(SCORES, "BaseScore", "Vector"),
    *field_paths(THREATS, "Type", "Description"),
)


def _threat_texts(threat_type: int) -> Column:
    return expr(
        f"filter({THREATS}, threat -> threat.Type = {threat_type}).Description.Value"
    )


def _exploit_status_flag(name: str) -> Column:
    return parse_yes_no_flag(
        name,
        lower_without_spaces(
            concat_ws(";", _threat_texts(THREAT_EXPLOIT_STATUS))
        ).contains,
    )


def _feature_tokens() -> Column:
    """Build feature tokens from an entry's CVSS metrics, impacts, CWE, disclosure flag and integer score thresholds."""
    cvss_metrics = flatten_non_null(
        transform(
            array_distinct(f"{SCORES}.Vector"), lambda vector: F.split(vector, "/")
        )
    )
    features = {
        "metric": cvss_metrics,
        "impact": transform(array_distinct(_threat_texts(THREAT_IMPACT)), normalized),
        "weakness": array("CWE.ID"),
        "disclosed": array(_exploit_status_flag("disclosed")),
        "score_from": sequence(
            lit(0), floor(max_valid_score(col(f"{SCORES}.BaseScore")))
        ),
    }

    def build_tokens(feature_name: str) -> Column:
        values = array_compact(
            fill_missing_lists(features[feature_name]).cast("array<string>")
        )
        return transform(values, lambda value: concat(lit(f"{feature_name}="), value))

    return concat(*map(build_tokens, features))


def predict_exploitation(
    bulletins: DataFrame, output_dir: str, held_out_prefix: str = HELD_OUT_PREFIX
) -> DataFrame:
    """Fit a logistic regression and predict the exploitation ``probability`` of each held-out entry.

    Writes ``model``, ``predictions`` and ``metrics``, which reports the held-out area under the ROC curve.
    """
    split = TrainTestSplit(
        bulletins,
        _exploit_status_flag("exploited").cast("double"),
        _feature_tokens(),
        held_out_prefix,
    )
    regression = LogisticRegression(
        family="binomial", maxIter=20, tol=1e-3, **split.penalty(10)
    )
    if model := split.fit(regression, output_dir):
        scored = model.transform(split.held_out).withColumn(
            "probability", vector_to_array("probability")[1]
        )
    else:
        scored = split.held_out.withColumn("probability", lit(0.5))
    predictions = overwrite_table(
        scored.selectExpr(
            "doc_id", "entry_index", "label = 1 AS exploited", "probability"
        ),
        f"{output_dir}/predictions",
    )

    labelled = predictions.filter("exploited IS NOT NULL").selectExpr(
        "double(exploited) AS label", "probability"
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled
    )
    has_both_labels = F.min("label") < F.max("label")
    report_metrics(
        labelled.agg(
            count("*").alias("labelled"),
            when(has_both_labels, auc).alias("area_under_roc"),
        ),
        output_dir,
    )
    return predictions


def exploitation_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict which new vulnerabilities will be exploited, to prioritize patching."""
    output_dir = output_dir or create_scratch_folder(spark, "exploitation")
    return predict_exploitation(
        load_latest_copies(spark, data_dir, _FIELDS), output_dir
    )
