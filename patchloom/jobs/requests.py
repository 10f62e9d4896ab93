"""Serve report requests in bulk, each from the bulletin version that was current at the time of the request."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from patchloom.functions import periods
from patchloom.operators.joins import salted_join
from patchloom.operators.ordered import as_of_join
from patchloom.plans.report import REPORT_FIELDS, ReportSettings, build_report
from patchloom.schema import DEFAULT_FAMILY, FEED_MONTH_KEY, SECTIONS
from patchloom.sources.scratch import (
    materialize,
    create_scratch_folder,
    overwrite_table,
)
from patchloom.sources.tables import load_archive, load_requests


def add_period_key(requests: DataFrame) -> DataFrame:
    """Add the ``doc_key`` of the bulletin month derived from each request's ``as_of``."""
    return requests.withColumn("doc_key", periods.period_key(periods.utc_date("as_of")))


def period_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bulletin month key of each request, or null if the request has no date."""
    return add_period_key(load_requests(spark, data_dir)).select(
        "request_id", "doc_key"
    )


def resolve_requests(requests: DataFrame, archive: DataFrame) -> DataFrame:
    """Resolve each request's month, family and the ``doc_id`` of the latest version fetched by ``as_of``, if any."""
    keyed = add_period_key(requests).fillna(DEFAULT_FAMILY, ["family"])
    versions = archive.select(*FEED_MONTH_KEY, "fetched_at", "doc_id")
    dated = as_of_join(
        keyed.filter("as_of IS NOT NULL"),
        versions,
        FEED_MONTH_KEY,
        "as_of",
        ["fetched_at", "doc_id"],
    )
    return dated.drop("fetched_at").unionByName(
        keyed.filter("as_of IS NULL"), allowMissingColumns=True
    )


def serve_requests(
    requests: DataFrame, archive: DataFrame, output_dir: str
) -> DataFrame:
    """Write report rows to ``reports`` and requests that cannot be served to ``unserved``.

    Returns each request with its month, its bulletin and the number of rows written for it.
    """
    resolved = materialize(resolve_requests(requests, archive))
    reason = expr("if(as_of IS NULL, 'no_run_date', 'no_bulletin_by_then')")
    unserved = (
        resolved.filter("doc_id IS NULL").drop("doc_id").withColumn("reason", reason)
    )
    overwrite_table(unserved, f"{output_dir}/unserved")

    # Join requests to the compact documents first, so the wide report rows are never shuffled.
    served = resolved.filter("doc_id IS NOT NULL").select(
        "request_id", "doc_key", "doc_id", "family"
    )
    documents = salted_join(
        served, archive.select("doc_id", *SECTIONS), ["doc_id"], salt_by=["request_id"]
    )
    reports = overwrite_table(
        build_report(documents, ReportSettings(family=col("family"))),
        f"{output_dir}/reports",
    )

    with_counts = resolved.join(
        reports.groupBy("request_id").count(), "request_id", "left"
    )
    row_count_expr = "if(doc_id IS NULL, NULL, coalesce(count, 0)) AS report_rows"
    return with_counts.selectExpr("request_id", "doc_key", "doc_id", row_count_expr)


def requested_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve every report request using its own feed, date and family, and return row counts per request."""
    archive = load_archive(spark, data_dir, REPORT_FIELDS, tree=True)
    return serve_requests(
        load_requests(spark, data_dir),
        archive,
        output_dir or create_scratch_folder(spark, "requests"),
    )
