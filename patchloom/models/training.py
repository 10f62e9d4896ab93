"""Shared model utilities: time-based train/test split, model persistence, metrics reporting and k-means."""

import logging

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array_append, col, expr, first, lit, xxhash64

from patchloom.plans.flat_tables import entries
from patchloom.sources.scratch import materialize_with_count

logger = logging.getLogger(__name__)

# Entries whose month key starts with this prefix are held out for prediction and never used for training.
HELD_OUT_PREFIX = "2024"
# Feature hashing uses every token while keeping model size independent of vocabulary size.
NUM_HASH_FEATURES = 2**16
# Added to every example, so that even one without text shares a feature with every class.
BIAS_TOKEN = "<entry>"

_IS_TRAINING = "NOT held_out AND label IS NOT NULL"


class TrainTestSplit:
    """Materializes each entry's ``label`` and ``tokens`` and splits the rows into training and held-out sets.

    Attributes:
        training: The labelled entries outside the held-out months.
        training_rows: The number of training rows.
        held_out: All entries in the held-out months, labelled or not.
    """

    def __init__(
        self, bulletins: DataFrame, label: Column, tokens: Column, held_out_prefix: str
    ):
        examples = entries(bulletins).select(
            "doc_id",
            "entry_index",
            col("doc_key").startswith(held_out_prefix).alias("held_out"),
            label.alias("label"),
            array_append(tokens, BIAS_TOKEN).alias("tokens"),
        )
        materialized, self.training_rows = materialize_with_count(
            examples, expr(f"count_if({_IS_TRAINING})")
        )
        self.training = materialized.filter(_IS_TRAINING)
        self.held_out = materialized.filter("held_out")

    def penalty(self, prior_weight: float) -> dict:
        """Return L2 regularization params equivalent to ``prior_weight`` examples, regardless of training set size.

        A token's coefficient then grows with the evidence for it, so no minimum frequency cutoff is needed.
        """
        return {
            "regParam": prior_weight / max(1, self.training_rows),
            "standardization": False,
        }

    def fit(self, estimator: Estimator, output_dir: str) -> PipelineModel | None:
        """Fit on the hashed tokens, save to ``model`` in ``output_dir``, and return the reloaded model.

        Returns ``None`` if there are no training rows.
        """
        if not self.training_rows:
            logger.warning(
                "no labelled entries to learn from, so no model is saved in %s",
                output_dir,
            )
            return None
        hashing_tf = HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        )
        Pipeline(stages=[hashing_tf, estimator]).fit(
            self.training
        ).write().overwrite().save(f"{output_dir}/model")
        return PipelineModel.load(f"{output_dir}/model")


def assign_kmeans_clusters(
    df: DataFrame, num_clusters: int, output_col: str, steps: int
) -> DataFrame:
    """Add the k-means cluster of ``features`` as ``output_col``, capping k at the number of distinct vectors."""
    num_clusters = (
        df.select(xxhash64("features")).distinct().limit(num_clusters).count()
    )
    if num_clusters < 2:
        return df.withColumn(output_col, lit(0))
    return (
        KMeans(
            k=num_clusters, predictionCol=output_col, maxIter=steps, tol=1e-3, seed=1
        )
        .fit(df)
        .transform(df)
    )


def report_metrics(metrics: DataFrame, output_dir: str) -> None:
    """Write a single row of held-out metrics as JSON to ``metrics`` in ``output_dir``, and log it."""
    observation = Observation()
    observed = metrics.observe(
        observation, *(first(name).alias(name) for name in metrics.columns)
    )
    observed.write.json(
        f"{output_dir}/metrics", mode="overwrite", ignoreNullFields=False
    )
    logger.info("held-out figures: %s", observation.get)
