"""Ingestion jobs that validate, land and decode raw downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, array_distinct, array_max, col, expr

from patchloom.functions.lists import length
from patchloom.functions.tree import families, get_product_leaves
from patchloom.plans.flat_tables import entries
from patchloom.schema import NOTES, REMEDIATIONS, REVISIONS, SCORES, STATUSES, THREATS
from patchloom.sources import files
from patchloom.sources.landing import land_documents, read_landed_documents
from patchloom.sources.month_folders import PARQUET, read_months, replace_months
from patchloom.sources.responses import (
    IS_ACCEPTED,
    accepted,
    classify,
    decode,
    distinct_by_month,
    newest_accepted,
)
from patchloom.sources.scratch import create_scratch_folder
from patchloom.sources.tables import load_responses

# Maps each child array to the name of its record count column.
RECORD_COUNTS = {
    REVISIONS: "revisions",
    NOTES: "notes",
    STATUSES: "statuses",
    SCORES: "score_sets",
    THREATS: "threats",
    REMEDIATIONS: "remediations",
}


def ingest(responses: DataFrame, output_dir: str) -> DataFrame:
    """Append new responses to the ``state=accepted`` or ``state=quarantined`` partition, subpartitioned by month.

    Both are written in a single pass, with the outcome, status and raw body. Fetch attempts already stored are skipped,
    so each is written exactly once even if the job is interrupted or rerun. Returns all stored rows.
    """
    spark = responses.sparkSession
    if files.exists(spark, output_dir) and files.has_data_files(spark, output_dir):
        existing_df = spark.read.schema("fetch_id bigint").parquet(
            files.escape_glob(output_dir)
        )
        responses = responses.join(
            existing_df.select("fetch_id"), "fetch_id", "left_anti"
        )
    state = expr(f"if({IS_ACCEPTED}, 'accepted', 'quarantined')")
    classified_df = classify(distinct_by_month(responses)).withColumn("state", state)
    classified_df.write.partitionBy("state", "doc_key").parquet(
        output_dir, mode="append"
    )
    return read_months(spark, output_dir, PARQUET, classified_df.schema)


def ingest_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store valid downloads and quarantine the rest with a reason, so that a bad download does not fail the job."""
    stored_df = ingest(
        load_responses(spark, data_dir),
        output_dir or create_scratch_folder(spark, "ingested"),
    )
    return stored_df.select("fetch_id", "feed_id", "doc_key", "outcome", "entries")


def compute_document_sizes(bulletins: DataFrame) -> DataFrame:
    """Count the entries, distinct CVEs, families and product leaves in each bulletin."""
    return bulletins.select(
        "feed_id",
        "doc_key",
        length("vulnerability").alias("entries"),
        length(array_compact(array_distinct("vulnerability.CVE"))).alias("cves"),
        length(families()).alias("families"),
        length(get_product_leaves()).alias("leaves"),
    )


def read_bulletins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the latest valid download per feed and month as JSON, then read the files and return document sizes."""
    output_dir = output_dir or create_scratch_folder(spark, "landed")
    land_documents(newest_accepted(load_responses(spark, data_dir)), output_dir)
    return compute_document_sizes(
        read_landed_documents(spark, output_dir, fields=["CVE"])
    )


def store_decoded(responses: DataFrame, output_dir: str) -> DataFrame:
    """Decode each valid response once into a nested table partitioned by month, and return that table."""
    decoded_df = decode(accepted(distinct_by_month(responses)))
    replace_months(decoded_df, output_dir, PARQUET, responses)
    return read_months(responses.sparkSession, output_dir, PARQUET, decoded_df.schema)


def parse_bulletins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and store the raw bodies as typed bulletins, and return each entry's record counts and maximum score."""
    stored_df = store_decoded(
        load_responses(spark, data_dir),
        output_dir or create_scratch_folder(spark, "decoded"),
    )
    return entries(stored_df).select(
        "fetch_id",
        "entry_index",
        "CVE",
        col("Title.Value").alias("Title_Value"),
        *(
            length(list_name).alias(column)
            for list_name, column in RECORD_COUNTS.items()
        ),
        array_max(f"{SCORES}.BaseScore").alias("max_base_score"),
    )
