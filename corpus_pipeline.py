"""Five-stage pipeline from raw documents to packed training sequences, materializing each stage before the next.

A stage takes a Spark session, the previous stage's output and the data directory. All but the last preserve the
input columns, including extra columns of any name. Handling of nulls, very long texts, ties and duplicate rows is
defined by each stage's operator, and every stage returns an empty DataFrame for empty input.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from patchloom.llm.decontamination import flag_contamination
from patchloom.llm.documents import apply_preserving_columns, load_table
from patchloom.llm.near_duplicates import drop_near_duplicates
from patchloom.llm.packing import pack_documents
from patchloom.llm.quality import score_quality
from patchloom.llm.queries import train_quality_model, resolve_tokenizer_path
from patchloom.llm.substrings import remove_repeated_passages
from patchloom.sources import files
from patchloom.sources.scratch import create_scratch_folder, short_lived

# Long enough to preserve common sentences and to leave most benchmark items intact for the decontamination stage.
PASSAGE_WORDS = 50


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    model = train_quality_model(spark, sf_dir)
    return apply_preserving_columns(
        docs, lambda df: score_quality(df, model).filter("predicted = 1")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (five-word shingles, similarity threshold 0.8), keeping the smallest id per cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, drop documents this empties, and recompute ``n_chars``."""

    def deduplicate_passages(df: DataFrame) -> DataFrame:
        return remove_repeated_passages(df, PASSAGE_WORDS).filter(
            "n_removed = 0 OR n_removed < n_words"
        )

    cleaned = apply_preserving_columns(docs, deduplicate_passages)
    return (
        cleaned.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    benchmark = load_table(spark, sf_dir, "benchmark")
    return apply_preserving_columns(
        docs, lambda df: flag_contamination(df, benchmark).filter("NOT contaminated")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 1,024-token sequences, returning the segments, each with a checksum."""
    return pack_documents(docs, resolve_tokenizer_path("byte_bpe_50k.json")).withColumn(
        "ids_crc32", crc32("token_ids")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def _find_completed_attempt(spark: SparkSession, folder: str) -> str | None:
    attempt_paths = (f"{folder}/{name}" for name in files.list_folder(spark, folder))
    return next(
        (path for path in attempt_paths if files.exists(spark, f"{path}/_SUCCESS")),
        None,
    )


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed segments.

    Each stage writes Parquet to ``<stage>/attempt-<id>`` under ``output_dir``, which defaults to a temporary
    directory in the shared checkpoint directory. A stage's intermediate tables are deleted once its output is
    written. To resume an interrupted run, pass the same ``output_dir``: completed stages are reused, even if the
    input has since changed, and incomplete attempts are ignored but not deleted.
    """
    output_dir = output_dir or create_scratch_folder(spark, "corpus")
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not (stage_path := _find_completed_attempt(spark, f"{output_dir}/{name}")):
            stage_path = f"{output_dir}/{name}/attempt-{uuid.uuid4().hex}"
            with short_lived():
                writer = stage(spark, docs, sf_dir).write
                writer.option(
                    "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
                ).parquet(stage_path)
        docs = spark.read.parquet(files.escape_glob(stage_path))
    return docs
