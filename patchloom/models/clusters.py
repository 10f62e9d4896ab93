"""Cluster products by their distribution of weakness classes (CWEs)."""

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from patchloom.models.training import NUM_HASH_FEATURES, assign_kmeans_clusters
from patchloom.plans.listings import AFFECTED_FIELDS, get_affected_products
from patchloom.sources.scratch import (
    materialize,
    create_scratch_folder,
    overwrite_table,
)
from patchloom.sources.tables import load_latest_copies

DEFAULT_NUM_CLUSTERS = 4
MIN_FINDINGS = 5


def build_weakness_profiles(bulletins: DataFrame) -> DataFrame:
    """Compute each product's ``profile``, a map from CWE to its share of the product's ``findings``.

    A finding is a distinct (CVE, CWE) pair. Products with fewer than ``MIN_FINDINGS`` are excluded.
    """
    product_keys = ["feed_id", "product_id"]
    return (
        get_affected_products(bulletins, carry=["CWE"])
        .filter("CWE.ID IS NOT NULL")
        .groupBy(*product_keys, col("CWE.ID").alias("cwe_id"))
        .agg(count_distinct("cve").alias("cves"))
        .groupBy(*product_keys)
        .agg(
            F.sum("cves").alias("findings"),
            expr("map_from_entries(collect_list(struct(cwe_id, cves))) AS counts"),
        )
        .filter(f"findings >= {MIN_FINDINGS}")
        .selectExpr(
            *product_keys,
            "findings",
            "transform_values(counts, (cwe_id, cves) -> cves / findings) AS profile",
        )
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    cwe_tokens_expr = "flatten(transform(map_entries(profile), e -> array_repeat(e.key, int(round(e.value * findings)))))"
    hashing_tf = HashingTF(
        inputCol="classes", outputCol="counts", numFeatures=NUM_HASH_FEATURES
    )
    term_counts = hashing_tf.transform(
        profiles.withColumn("classes", expr(cwe_tokens_expr))
    )
    features_df = (
        Normalizer(inputCol="counts", outputCol="features", p=1.0)
        .transform(term_counts)
        .drop("classes", "counts")
    )
    return assign_kmeans_clusters(
        features_df, num_clusters, "cluster_id", steps=50
    ).drop("features")


def _compute_mean_profiles(clustered: DataFrame) -> DataFrame:
    sizes = clustered.groupBy("cluster_id").agg(count("*").alias("products"))
    shares = clustered.selectExpr("cluster_id", "explode(profile) AS (cwe_id, share)")
    totals = shares.groupBy("cluster_id", "cwe_id").agg(F.sum("share").alias("total"))
    return totals.join(sizes, "cluster_id").selectExpr(
        "cluster_id", "products", "cwe_id", "total / products AS share"
    )


def cluster_products(
    bulletins: DataFrame, output_dir: str, num_clusters: int = DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Run k-means on the profiles as sparse vectors. Writes each cluster's size and mean profile to ``clusters``."""
    clustered = _assign_clusters(
        materialize(build_weakness_profiles(bulletins)), num_clusters
    )
    overwrite_table(_compute_mean_profiles(clustered), f"{output_dir}/clusters")
    return clustered.drop("profile")


def product_risk_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group products into four clusters by their distribution of weakness classes."""
    bulletins = load_latest_copies(spark, data_dir, (*AFFECTED_FIELDS, "CWE.ID"))
    return cluster_products(
        bulletins, output_dir or create_scratch_folder(spark, "risk-clusters")
    )
