"""Sketches and samples whose memory and shuffle costs do not grow with the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from patchloom.functions.periods import is_month_key
from patchloom.functions.scores import is_on_scale, severity
from patchloom.operators.ranking import top_n_per_group
from patchloom.plans.flat_tables import entries
from patchloom.plans.listings import AFFECTED_FIELDS, get_affected_families
from patchloom.schema import SCORES
from patchloom.sources.scratch import create_scratch_folder, overwrite_table
from patchloom.sources.tables import load_archive, load_latest_copies, load_updates

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# A heavy hitter has at least 1 / HEAVY_HITTER_DIVISOR of all deliveries. With the counters below, the count error is
# under 1/4000 of all deliveries, so the reporting threshold can safely be set between that share and half of it.
HEAVY_HITTER_DIVISOR = 1000
FREQUENT_ITEM_COUNTERS = 20_000
_SKETCH_MERGE_FAN_IN = 256

_SCORE_FIELDS = (f"{SCORES}.BaseScore",)


def build_cve_sketches(bulletins: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of CVEs per family and month."""
    # Hash first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("cve"), HLL_LG_CONFIG_K).alias("sketch")
    return (
        get_affected_families(bulletins.filter(is_month_key("doc_key")))
        .groupBy("family", "doc_key")
        .agg(sketch)
    )


def estimate_distinct_cves(sketches: DataFrame) -> DataFrame:
    """Estimate distinct CVEs per family by month, by year and overall, using only the monthly sketches."""
    spans = sketches.selectExpr(
        "family",
        "explode(array(doc_key, left(doc_key, 4), 'ALL')) AS time_span",
        "sketch",
    )
    return spans.groupBy("family", "time_span").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("cves")
    )


def approx_distinct_cves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write mergeable CVE sketches for each family and estimate the distinct count for each time span."""
    sketches = build_cve_sketches(
        load_archive(spark, data_dir, AFFECTED_FIELDS, tree=True)
    )
    return estimate_distinct_cves(
        overwrite_table(
            sketches,
            f"{output_dir or create_scratch_folder(spark, 'summaries')}/cve_sketches",
        )
    )


def estimate_score_quantiles(bulletins: DataFrame) -> DataFrame:
    """Return the count and approximate p50, p90 and p99 of in-range base scores per month."""
    quantiles = percentile_approx("score", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        entries(bulletins)
        .select("doc_key", explode(f"{SCORES}.BaseScore").alias("score"))
        .filter(is_on_scale(col("score")))
        .groupBy("doc_key")
        .agg(count("*").alias("score_sets"), quantiles.alias("at"))
        .selectExpr(
            "doc_key", "score_sets", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
        )
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each month's current base scores."""
    return estimate_score_quantiles(load_latest_copies(spark, data_dir, _SCORE_FIELDS))


def find_frequent_cves(updates: DataFrame) -> DataFrame:
    """Find heavy hitters: all CVEs with at least 0.1% of deliveries, and none with less than 0.05%.

    Each input partition produces one frequent-items sketch, and the sketches are merged in two stages.
    """
    num_counters = FREQUENT_ITEM_COUNTERS
    merge_aggs = [
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("total").alias("total"),
    ]
    return (
        updates.filter("cve IS NOT NULL")
        .withColumn("tier", expr(f"spark_partition_id() DIV {_SKETCH_MERGE_FAN_IN}"))
        .groupBy("tier")
        .agg(
            expr(f"approx_top_k_accumulate(cve, {num_counters}) AS sketch"),
            count("*").alias("total"),
        )
        # Group by a constant so that empty input produces no groups; Spark cannot combine zero sketches.
        .groupBy(lit(True))
        .agg(*merge_aggs)
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {2 * HEAVY_HITTER_DIVISOR}))",
            "total",
        )
        .filter(f"count * {HEAVY_HITTER_DIVISOR} >= 0.75 * total")
        .selectExpr("item AS cve", "count AS deliveries", "total AS total_deliveries")
    )


def approx_busiest_cves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the vulnerabilities that dominate the update traffic, with approximate counts."""
    return find_frequent_cves(load_updates(spark, data_dir))


def sample_entries(bulletins: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample ``size`` entries per month and severity, taking those with the lowest key hashes for ``seed``."""
    strata_cols = ["doc_key", "severity"]
    with_severity = entries(bulletins).withColumn(
        "severity", severity(array_max(f"{SCORES}.BaseScore"))
    )
    hashed = with_severity.select(
        *strata_cols,
        "doc_id",
        "entry_index",
        xxhash64(lit(seed), "doc_id", "entry_index").alias("lot"),
    )
    sampled = top_n_per_group(
        hashed, strata_cols, ["lot", "doc_id", "entry_index"], size, "draw"
    )
    populations = with_severity.groupBy(*strata_cols).agg(
        count("*").alias("population")
    )
    return sampled.join(populations, strata_cols).select(
        *strata_cols, "draw", "population", "doc_id", "entry_index"
    )


def review_sample(
    spark: SparkSession, data_dir: str, size: int = 5, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of current vulnerabilities, stratified by month and severity, for manual review."""
    return sample_entries(
        load_latest_copies(spark, data_dir, _SCORE_FIELDS), size, seed
    )
