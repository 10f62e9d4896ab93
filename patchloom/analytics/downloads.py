"""Download health checks: archive gaps and feed outages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count_distinct, expr, struct

from patchloom.functions.periods import month_key, month_start
from patchloom.operators.ordered import with_previous
from patchloom.schema import FEED_MONTH_KEY
from patchloom.sources.responses import FIRST_ERROR_STATUS, RESPONSE_VERSION
from patchloom.sources.tables import load_archive, load_responses


def find_missing_months(archive: DataFrame, responses: DataFrame) -> DataFrame:
    """Return months with no bulletin between each feed's first and last month, with download attempt statistics."""
    missing_months_expr = "array_except(sequence(array_min(months), array_max(months), INTERVAL 1 MONTH), months)"
    gaps = (
        archive.select(*FEED_MONTH_KEY)
        .distinct()
        .groupBy("feed_id")
        .agg(collect_set(month_start("doc_key")).alias("months"))
        .selectExpr("feed_id", f"explode({missing_months_expr}) AS month")
        .select("feed_id", month_key("month").alias("doc_key"))
    )
    attempts = responses.groupBy(*FEED_MONTH_KEY).agg(
        count_distinct("fetch_id").alias("attempts"),
        F.max(struct(*RESPONSE_VERSION, "http_status")).alias("last"),
    )
    return gaps.join(attempts, list(FEED_MONTH_KEY), "left").selectExpr(
        *FEED_MONTH_KEY,
        "coalesce(attempts, 0) AS attempts",
        "last.fetched_at AS last_attempt_at",
        "last.http_status AS last_status",
    )


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each feed's archive and summarize their download attempts."""
    return find_missing_months(
        load_archive(spark, data_dir), load_responses(spark, data_dir)
    )


def find_failure_streaks(responses: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive failed downloads for each feed.

    A streak's failures and the success that ends it share the same previous success, which is the grouping key.
    """
    attempts = responses.selectExpr(
        "feed_id",
        *RESPONSE_VERSION,
        f"if(http_status < {FIRST_ERROR_STATUS}, fetch_id, NULL) AS answer",
    ).distinct()
    failure_filter = "FILTER (WHERE answer IS NULL)"
    return (
        with_previous(
            attempts, ["feed_id"], RESPONSE_VERSION, "answer", "previous_answer"
        )
        .groupBy("feed_id", "previous_answer")
        .agg(
            expr(f"min(struct(fetched_at, fetch_id)) {failure_filter} AS first"),
            expr(f"max(fetched_at) {failure_filter} AS last_failed_at"),
            expr(f"count(*) {failure_filter} AS failures"),
            expr("max(fetched_at) FILTER (WHERE answer IS NOT NULL) AS recovered_at"),
        )
        .filter("failures > 0")
        .selectExpr(
            "first.fetch_id AS first_fetch_id",
            "feed_id",
            "first.fetched_at AS started_at",
            "last_failed_at",
            "failures",
            "recovered_at",
        )
    )


def download_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's download failure streaks and their recovery times."""
    return find_failure_streaks(load_responses(spark, data_dir))
