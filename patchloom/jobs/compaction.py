"""A content-addressed store that can losslessly restore every archived version of every bulletin.

Each month is fetched repeatedly, mostly unchanged. The store has three tables: ``entries`` and ``trees`` are
deduplicated per feed by content digest, and ``manifests`` lists the digests in each version. Duplicates are combined
before the shuffle, and everything is keyed by digest, so no feed becomes a hot key.

Later downloads are stored as incremental *additions*: the same three tables in a separate folder, with only new rows.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    count,
    explode,
    expr,
    first,
    sha2,
    struct,
    to_json,
    transform,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from patchloom.functions.lists import SEPARATOR, fill_missing_lists, length, let
from patchloom.schema import SECTIONS, ALL_ENTRY_FIELDS
from patchloom.session import apply_default_settings
from patchloom.sources import files
from patchloom.sources.scratch import create_scratch_folder, create_table
from patchloom.sources.tables import load_archive

_VERSION_COLUMNS = ("doc_id", "feed_id", "doc_key", "fetched_at")
_CONTENT_KEY = ["feed_id", "digest"]
_VERIFIED = "_VERIFIED"
_ADDITIONS_FOLDER = "additions"
# Per-task limits on compressed input and on shuffled entries and trees, sized to sort in a few hundred MB of memory.
_SPLIT_SIZE = "16m"
_RECORDS_PER_TASK = 40_000


class RestoreError(RuntimeError):
    """Raised when a store fails to restore its source bulletins or has not been verified."""


class CompactStore(NamedTuple):
    """``entries`` and ``trees`` store ``content`` by feed and ``digest``; ``manifests`` has one row per version."""

    entries: DataFrame
    trees: DataFrame
    manifests: DataFrame


def content_digest(value: Column) -> Column:
    """Return the SHA-256 of a nested record, or null for null. Null and empty arrays or structs hash differently."""
    return unhex(sha2(to_json(value), 256))


def _deduplicate_content(archive: DataFrame, content: Column) -> DataFrame:
    content_df = archive.select("feed_id", content.alias("content")).filter(
        "content IS NOT NULL"
    )
    by_digest = content_df.groupBy(
        "feed_id", content_digest(col("content")).alias("digest")
    )
    return by_digest.agg(first("content").alias("content"))


def _build_store(archive: DataFrame) -> CompactStore:
    manifests = archive.select(
        *_VERSION_COLUMNS,
        content_digest(col("producttree")).alias("tree_digest"),
        transform("vulnerability", content_digest).alias("entry_digests"),
    )
    entries = _deduplicate_content(archive, explode("vulnerability"))
    trees = _deduplicate_content(archive, col("producttree"))
    return CompactStore(entries, trees, manifests)


def _write_store(store: CompactStore, folder: str) -> CompactStore:
    return CompactStore(
        *(create_table(df, f"{folder}/{name}") for name, df in store._asdict().items())
    )


def restore(store: CompactStore, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """Restore the given bulletins (default: all) in the archive schema. Each task assembles one bulletin at a time."""
    manifests = (
        store.manifests
        if doc_ids is None
        else store.manifests.filter(col("doc_id").isin(list(doc_ids)))
    )
    entry_lists_df = (
        manifests.selectExpr(
            "doc_id", "feed_id", "posexplode(entry_digests) AS (place, digest)"
        )
        .join(store.entries, _CONTENT_KEY, "left")
        .groupBy("doc_id")
        .agg(expr("sort_array(collect_list(struct(place, content))).content AS listed"))
    )
    metadata_df = manifests.selectExpr(
        *_VERSION_COLUMNS,
        "tree_digest AS digest",
        "entry_digests IS NOT NULL AS has_list",
    )
    with_trees_df = metadata_df.join(store.trees, _CONTENT_KEY, "left")
    entries = when(col("has_list"), fill_missing_lists("listed")).alias("vulnerability")
    return with_trees_df.join(entry_lists_df, "doc_id", "left").select(
        *_VERSION_COLUMNS, col("content").alias("producttree"), entries
    )


def _to_positional_schema(kind: DataType) -> DataType:
    """Recursively rename struct fields to their ordinal positions."""
    if isinstance(kind, ArrayType):
        return ArrayType(_to_positional_schema(kind.elementType))
    if isinstance(kind, StructType):
        return StructType(
            [
                StructField(str(index), _to_positional_schema(field.dataType))
                for index, field in enumerate(kind)
            ]
        )
    return kind


def _serialize_record(record: Column, kind: DataType) -> Column:
    """Serialize an entry or tree so that it is cheaper to shuffle and compares equal only if the records are equal.

    The format is JSON with positional field names. JSON encoding turns invalid UTF-8 bytes into the replacement
    character, so the original record is included whenever the JSON contains that character.
    """

    def add_raw_fallback(json_text: Column) -> Column:
        return struct(
            json_text.alias("text"),
            when(json_text.contains("\ufffd"), record).alias("record"),
        )

    return when(
        record.isNotNull(),
        let(to_json(record.cast(_to_positional_schema(kind))), add_raw_fallback),
    )


def verify(archive: DataFrame, store: CompactStore) -> None:
    """Raise :class:`RestoreError` unless the store restores exactly the archive's bulletins, once each and unchanged.

    Full documents are compared, so the check does not rely on the digests. Each original is shuffled once, to the task
    that restores it, and that task emits only the comparison result.
    """
    tree_type = archive.schema["producttree"].dataType
    entry_type = archive.schema["vulnerability"].dataType.elementType
    serialized_archive = archive.select(
        *_VERSION_COLUMNS,
        _serialize_record(col("producttree"), tree_type).alias("producttree"),
        transform(
            "vulnerability", lambda record: _serialize_record(record, entry_type)
        ).alias("vulnerability"),
    )
    serialized_store = store._replace(
        entries=store.entries.withColumn(
            "content", _serialize_record(col("content"), entry_type)
        ),
        trees=store.trees.withColumn(
            "content", _serialize_record(col("content"), tree_type)
        ),
    )
    original_df, restored_df = (
        df.select("doc_id", struct(*_VERSION_COLUMNS, *SECTIONS).alias(side))
        for side, df in [
            ("original", serialized_archive),
            ("restored", restore(serialized_store)),
        ]
    )
    is_match = expr("count(*) = 1 AND every(original <=> restored) AS same")
    mismatched_df = (
        original_df.join(restored_df, "doc_id", "full")
        .groupBy("doc_id")
        .agg(is_match)
        .filter("NOT same")
    )
    mismatch_count, first_doc_id = mismatched_df.agg(
        count("*"), F.min("doc_id")
    ).first()
    if mismatch_count:
        raise RestoreError(
            f"the store does not restore {mismatch_count} of the bulletins; the first is {first_doc_id}"
        )


@contextmanager
def _scale_partitions_for(
    archive: DataFrame, stored_records: int = 0
) -> Iterator[None]:
    """Temporarily scale the partition count with the archive size so that sorts do not spill.

    A split size or initial partition count already set on the session is left unchanged.
    """
    spark = archive.sparkSession
    record_count = stored_records + (
        archive.agg(F.sum(length("vulnerability.CVE") + 1)).first()[0] or 0
    )
    num_partitions = max(
        math.ceil(record_count / _RECORDS_PER_TASK),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": _SPLIT_SIZE,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
    }
    applied_settings = apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for name in applied_settings:
            spark.conf.unset(name)


def compact(archive: DataFrame, folder: str) -> CompactStore:
    """Write the archive as a store, verify it, and mark it as verified. ``folder`` must not already contain a store."""
    with _scale_partitions_for(archive):
        store = _write_store(_build_store(archive), folder)
        verify(archive, store)
    files.touch(archive.sparkSession, f"{folder}/{_VERIFIED}")
    return store


def extend(downloads: DataFrame, folder: str) -> CompactStore:
    """Append bulletins to the store in ``folder``, writing only new rows, and return the full store.

    The addition is committed only after all ``downloads`` pass verification, so interrupted or repeated calls are safe.
    An existing ``doc_id`` with different content raises :class:`RestoreError`. Concurrent writers are not supported.
    """
    spark = downloads.sparkSession
    addition_dir = f"{folder}/{_ADDITIONS_FOLDER}/{uuid.uuid4().hex}"
    existing = open_store(spark, folder)
    join_inputs = zip(
        _build_store(downloads), existing, (_CONTENT_KEY, _CONTENT_KEY, ["doc_id"])
    )
    with _scale_partitions_for(
        downloads, existing.entries.count() + existing.trees.count()
    ):
        added = _write_store(
            CompactStore(
                *(new.join(old, key, "left_anti") for new, old, key in join_inputs)
            ),
            addition_dir,
        )
        store = CompactStore(*map(DataFrame.unionByName, existing, added))
        verify(
            downloads,
            store._replace(
                manifests=store.manifests.join(downloads, "doc_id", "left_semi")
            ),
        )
    files.touch(spark, f"{addition_dir}/{_VERIFIED}")
    return store


def open_store(spark: SparkSession, folder: str) -> CompactStore:
    """Load a store written by :func:`compact`, including its verified additions. Raise if the store is unverified."""
    if not files.exists(spark, f"{folder}/{_VERIFIED}"):
        raise RestoreError(f"{folder} holds no verified store")
    addition_dirs = (
        f"{folder}/{_ADDITIONS_FOLDER}/{name}"
        for name in files.list_folder(spark, f"{folder}/{_ADDITIONS_FOLDER}")
    )
    verified_dirs = [
        files.escape_glob(path)
        for path in (folder, *addition_dirs)
        if files.exists(spark, f"{path}/{_VERIFIED}")
    ]
    return CompactStore(
        *(
            spark.read.parquet(*(f"{path}/{name}" for path in verified_dirs))
            for name in CompactStore._fields
        )
    )


def _find_first_references(manifests: DataFrame, digest: Column) -> DataFrame:
    """Return the earliest ``doc_id`` referencing each ``digest`` per feed. Later additions may change the result."""
    references_df = manifests.select(*_VERSION_COLUMNS, digest.alias("digest")).filter(
        "digest IS NOT NULL"
    )
    return references_df.groupBy(*_CONTENT_KEY).agg(
        expr("min(struct(fetched_at, doc_id)).doc_id AS doc_id")
    )


def summarize_store(store: CompactStore) -> DataFrame:
    """Return each restored bulletin's entry count, CVEs, new entry count and the first ``doc_id`` with its tree."""
    summary_store = store._replace(
        entries=store.entries.withColumn("content", col("content.CVE")),
        trees=_find_first_references(
            store.manifests, col("tree_digest")
        ).withColumnRenamed("doc_id", "content"),
    )
    new_entry_counts_df = (
        _find_first_references(store.manifests, explode("entry_digests"))
        .groupBy("doc_id")
        .count()
    )
    return (
        restore(summary_store)
        .join(new_entry_counts_df, "doc_id", "left")
        .select(
            "doc_id",
            "feed_id",
            "doc_key",
            array_size("vulnerability").cast("bigint").alias("entries"),
            array_join("vulnerability", SEPARATOR).alias("cves"),
            zeroifnull("count").alias("new_entries"),
            col("producttree").alias("tree_doc_id"),
        )
    )


def archive_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    append: bool = False,
) -> DataFrame:
    """Deduplicate each feed's entries and product trees into a verified store and return a summary of each version.

    The source archive is not modified. With ``append``, it is added to the existing store in ``output_dir``.
    """
    archive = load_archive(spark, data_dir, ALL_ENTRY_FIELDS, tree=True)
    write_fn = extend if append else compact
    return summarize_store(
        write_fn(archive, output_dir or create_scratch_folder(spark, "compacted"))
    )


def restore_bulletins(
    spark: SparkSession, data_dir: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Restore the given bulletins (default: all) from the compacted store in ``data_dir``."""
    return restore(open_store(spark, data_dir), doc_ids)
