"""Read and write the landing zone: one JSON file per downloaded bulletin, under ``doc_key=<month>/feed_id=<feed>``."""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import quote

import pyarrow
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from patchloom.schema import ALL_ENTRY_FIELDS
from patchloom.sources import files
from patchloom.sources.month_folders import (
    EMPTY_KEY_FOLDER,
    MONTH_PREFIX,
    stored_months,
)
from patchloom.sources.responses import classify, decode
from patchloom.sources.scratch import materialize

# A JSON object body ends with a closing brace or whitespace.
_BODY_TRAILING_CHARS = "} \t\r\n"


class MissingMonthError(LookupError):
    """Raised when no bulletin exists for a requested month."""


def _write_with_pyarrow(documents: DataFrame, uri: str) -> None:
    """Write files directly from each task. Each file is committed by rename, so retried or failed tasks are safe."""

    def write_files(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        file_system, root = pyarrow.fs.FileSystem.from_uri(uri)
        for batch in batches:
            feed_ids, doc_keys, bodies = (
                column.to_pylist() for column in batch.columns
            )
            partition_paths = {
                doc_key: f"{root}/{MONTH_PREFIX}{quote(doc_key, safe='') or EMPTY_KEY_FOLDER}"
                for doc_key in doc_keys
            }
            for partition_path in partition_paths.values():
                file_system.create_dir(partition_path)
            for feed_id, doc_key, body in zip(feed_ids, doc_keys, bodies):
                temp_path = f"{partition_paths[doc_key]}/.{uuid.uuid4().hex}"
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(body)
                file_system.move(
                    temp_path, f"{partition_paths[doc_key]}/feed_id={feed_id}.json"
                )
        return iter(())

    binary_df = documents.selectExpr("feed_id", "doc_key", "binary(body) AS body")
    binary_df.mapInArrow(write_files, "feed_id bigint").write.format("noop").mode(
        "append"
    ).save()


def _write_with_text_writer(documents: DataFrame, folder: str) -> None:
    """Write with Spark's text writer. It always appends a line separator, so use each body's last character as one."""
    documents = materialize(documents)
    truncated_body = expr("left(body, length(body) - 1)")
    for last_char in _BODY_TRAILING_CHARS:
        truncated_df = documents.filter(col("body").endswith(last_char)).withColumn(
            "body", truncated_body
        )
        writer = truncated_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("doc_key", "feed_id").text(folder, lineSep=last_char)


def land_documents(responses: DataFrame, folder: str) -> None:
    """Write each row's accepted ``body``, byte for byte, to the file for its ``feed_id`` and ``doc_key``.

    If PyArrow can access the folder, the executors write the files directly. Otherwise this falls back to Spark's
    writer, which is much slower because it commits the files sequentially.
    """
    spark = responses.sparkSession
    documents = responses.select("feed_id", "doc_key", "body")
    uri = files.qualified_uri(spark, folder)
    try:
        pyarrow.fs.FileSystem.from_uri(uri)
    except (OSError, pyarrow.ArrowException):
        _write_with_text_writer(documents, folder)
    else:
        _write_with_pyarrow(documents, uri)
        files.touch(spark, f"{folder}/_SUCCESS")


def read_landed_documents(
    spark: SparkSession,
    folder: str,
    months: Sequence[str] | None = None,
    fields: Iterable[str] = ALL_ENTRY_FIELDS,
) -> DataFrame:
    """Read the landed bulletins for the given months (all by default), deriving feed and month from the file path.

    Raises :class:`MissingMonthError` if a requested month has no files. The scan fails if a file contains anything
    other than a single JSON object.
    """
    paths = [folder]
    if months:
        partition_paths = stored_months(spark, folder)
        if missing_months := [
            month
            for month in months
            if month not in partition_paths
            or not files.has_data_files(spark, partition_paths[month])
        ]:
            raise MissingMonthError(
                f"no bulletin has been landed for {', '.join(missing_months)}"
            )
        paths = sorted({partition_paths[month] for month in months})
    reader = spark.read.schema("body string, doc_key string").option("basePath", folder)
    raw_df = reader.text([files.escape_glob(path) for path in paths], wholetext=True)
    classified_df = classify(
        raw_df.selectExpr(
            "body", "doc_key", "_metadata.file_path AS path", "200 AS http_status"
        )
    )
    validated_df = classified_df.selectExpr(
        r"bigint(regexp_extract(path, r'/feed_id=(-?\d+)(\.json|/[^/]+)$')) AS feed_id",
        "coalesce(doc_key, '') AS doc_key",
        "if(outcome = 'not_json_object', raise_error(path || ' is not one JSON object'), body) AS body",
    )
    decoded_df = decode(validated_df, fields)
    return decoded_df if months is None or months else decoded_df.limit(0)
