"""Tests for the compacted store: deduplication, restoration and corruption detection."""

from pathlib import Path

import pyarrow.parquet
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit, nvl, reverse, transform, when

from patchloom.cli import main
from patchloom.jobs import compaction
from patchloom.jobs.compaction import (
    RestoreError,
    compact,
    summarize_store,
    extend,
    open_store,
    restore_bulletins,
    verify,
)
from patchloom.schema import ALL_ENTRY_FIELDS
from patchloom.sources.tables import load_archive
from tests.builders import (
    DEFAULT_PRODUCT_TREE,
    make_arrow_table,
    to_multiset,
    make_bulletin,
    entry,
    make_input_df,
    write_tables,
)

# Entries that differ only in null versus empty values, or in list order.
NEAR_DUPLICATE_ENTRIES = [
    {},
    {"Title": {}},
    {"Title": {"Value": ""}},
    {"Notes": []},
    {"Notes": [None]},
    {"Notes": [{}]},
    entry("A", ["1", "2"]),
    entry("A", ["2", "1"]),
]
BULLETINS = [
    make_bulletin(5, [entry("B"), None, entry("B"), entry("")], hours=0),
    make_bulletin(
        1, [*NEAR_DUPLICATE_ENTRIES, entry("B")], hours=1, doc_key="2022-May"
    ),
    make_bulletin(2, NEAR_DUPLICATE_ENTRIES[::-1], hours=1, products={}),
    make_bulletin(3, None, hours=2, products={"Branch": []}),
    make_bulletin(4, [], hours=3, products=None),
    make_bulletin(6, [entry("B")], feed_id=2, hours=4, products=DEFAULT_PRODUCT_TREE),
    make_bulletin(7, [None], feed_id=2, hours=4, products=DEFAULT_PRODUCT_TREE),
]


def to_sorted_documents(table):
    return table.sort_by("doc_id").to_pylist()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("store"))
    compact(make_input_df(spark, "bulletins", BULLETINS), path)
    return path


def test_deduplicates_entries_and_trees_per_feed(spark, folder):
    store = open_store(spark, folder)
    assert (store.entries.count(), store.trees.count()) == (11, 4)
    assert sorted(
        to_multiset(
            summarize_store(store),
            "doc_id",
            "entries",
            "cves",
            "new_entries",
            "tree_doc_id",
        )
    ) == [
        (1, 9, "A; A; B", 8, 5),
        (2, 8, "A; A", 0, 2),
        (3, None, None, 0, 3),
        (4, 0, "", 0, None),
        (5, 4, "B; B; ", 2, 5),
        (6, 1, "B", 1, 6),
        (7, 1, "", 0, 6),
    ]


def test_restores_all_or_selected_bulletins_from_store(spark, folder, tmp_path):
    originals = to_sorted_documents(make_arrow_table("bulletins", BULLETINS))
    assert to_sorted_documents(restore_bulletins(spark, folder).toArrow()) == originals
    assert (
        main(
            [
                "restore-bulletins",
                "--input",
                folder,
                "--doc-ids",
                "2",
                "3",
                "--output",
                f"{tmp_path}/two",
            ]
        )
        == 0
    )
    restored = to_sorted_documents(
        pyarrow.parquet.read_table(tmp_path / "two").cast(
            make_arrow_table("bulletins", []).schema
        )
    )
    assert restored == originals[1:3]


# Each case deliberately corrupts one table of the store.
CORRUPTION_CASES = {
    "lost entry": ("entries", lambda df: df.filter("content.CVE IS DISTINCT FROM 'B'")),
    "changed entry": (
        "entries",
        lambda df: df.withColumn("content", df.content.withField("CVE", lit("B"))),
    ),
    "repeated tree": ("trees", lambda df: df.union(df.filter("feed_id = 2"))),
    "lost manifest": ("manifests", lambda df: df.filter("doc_id <> 4")),
    "other order": (
        "manifests",
        lambda df: df.withColumn("entry_digests", reverse("entry_digests")),
    ),
    "extra manifest": (
        "manifests",
        lambda df: df.union(df.withColumn("doc_id", df.doc_id + 100)),
    ),
    "repeated empty manifest": (
        "manifests",
        lambda df: df.union(df.filter("doc_id = 4")),
    ),
    "empty for null": (
        "manifests",
        lambda df: df.withColumn("entry_digests", nvl("entry_digests", array())),
    ),
    "null for empty notes": (
        "entries",
        lambda df: df.withColumn(
            "content",
            df.content.withField(
                "Notes", expr("if(size(content.Notes) = 0, NULL, content.Notes)")
            ),
        ),
    ),
}


@pytest.mark.parametrize(
    "name, damage", CORRUPTION_CASES.values(), ids=CORRUPTION_CASES
)
def test_corrupted_store_fails_verification(spark, folder, name, damage):
    store = open_store(spark, folder)
    with pytest.raises(RestoreError, match="does not restore"):
        verify(
            make_input_df(spark, "bulletins", BULLETINS),
            store._replace(**{name: damage(getattr(store, name))}),
        )


def test_invalid_utf8_is_preserved_and_compared_bytewise(spark, tmp_path):
    def make_archive_df(byte):
        # Synthetic, deliberately invalid UTF-8.
        cve = lit(bytes([byte])).cast("string")
        entries = transform(
            "vulnerability", lambda record: record.withField("CVE", cve)
        )
        return make_input_df(
            spark, "bulletins", [make_bulletin(1, [entry("A")])]
        ).withColumn("vulnerability", entries)

    store = compact(make_archive_df(0xFE), str(tmp_path))
    assert store.entries.select(F.hex("content.CVE")).first()[0] == "FE"
    with pytest.raises(RestoreError, match="does not restore 1 of"):
        verify(make_archive_df(0xFF), store)


def test_store_cannot_be_opened_after_failed_verification(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        compaction,
        "content_digest",
        lambda value: when(value.isNotNull(), lit(b"same")),
    )
    with pytest.raises(RestoreError, match="does not restore"):
        compact(make_input_df(spark, "bulletins", BULLETINS), str(tmp_path))
    with pytest.raises(RestoreError, match="no verified store"):
        open_store(spark, str(tmp_path))


def test_out_of_order_incremental_loads_match_full_compaction(spark, folder, tmp_path):
    incremental_path = str(tmp_path)
    compact(make_input_df(spark, "bulletins", BULLETINS[2:4]), incremental_path)
    for batch in (BULLETINS[3:], [], BULLETINS[:3]):
        extend(make_input_df(spark, "bulletins", batch), incremental_path)
    with pytest.raises(RestoreError, match="the first is 2"):
        extend(
            make_input_df(
                spark,
                "bulletins",
                [make_bulletin(2, [entry("other")]), make_bulletin(8, [entry("new")])],
            ),
            incremental_path,
        )

    incremental_store = open_store(spark, incremental_path)
    full_store = open_store(spark, folder)
    assert [df.count() for df in incremental_store] == [df.count() for df in full_store]
    assert to_multiset(summarize_store(incremental_store)) == to_multiset(
        summarize_store(full_store)
    )
    assert to_sorted_documents(
        restore_bulletins(spark, incremental_path).toArrow()
    ) == to_sorted_documents(make_arrow_table("bulletins", BULLETINS))


def test_existing_store_is_not_overwritten(spark, folder):
    with pytest.raises(AnalysisException, match="already exists"):
        compact(make_input_df(spark, "bulletins", []), folder)
    assert open_store(spark, folder).manifests.count() == len(BULLETINS)


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so that small tables shuffle like large ones."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def measure_shuffle_bytes(spark, action):
    """Run ``action`` and return the total size in bytes of the shuffle files it writes."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    action()
    return sum(file.stat().st_size for file in list_shuffle_files() - existing_files)


@pytest.mark.usefixtures("no_broadcasts")
def test_verification_costs_less_than_three_archive_shuffles(spark, tmp_path):
    entries = [
        entry(f"CVE-{i}", [str(i * step % 997) for step in range(1, 9)])
        for i in range(2_000)
    ]
    bulletins = [make_bulletin(doc_id, entries[doc_id::200]) for doc_id in range(200)]
    archive_df = load_archive(
        spark,
        write_tables(tmp_path / "data", bulletins=bulletins),
        ALL_ENTRY_FIELDS,
        tree=True,
    )
    store = compact(archive_df, f"{tmp_path}/store")
    baseline_bytes = measure_shuffle_bytes(
        spark, archive_df.repartition("doc_id").toArrow
    )
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: verify(archive_df, store))
        < 3 * baseline_bytes
    )


def test_partitions_scale_with_archive_size_and_session_conf_is_preserved(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(compaction, "_RECORDS_PER_TASK", 10)
    archive_df = make_input_df(
        spark,
        "bulletins",
        [make_bulletin(doc_id, [entry(f"CVE-{doc_id}")]) for doc_id in range(100)],
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1")
    try:
        original_conf = spark.conf.getAll
        assert len(compact(archive_df, str(tmp_path)).entries.inputFiles()) > int(
            original_conf["spark.sql.shuffle.partitions"]
        )
        assert spark.conf.getAll == original_conf
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.minPartitionSize")
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
