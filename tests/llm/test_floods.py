"""Test that a hot key (one row, ID included, repeated for a third of a table) neither overloads a task nor changes results."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from patchloom.llm.decontamination import flag_contamination
from patchloom.llm.floods import assign_blocks, deduplicate_hot_keys
from patchloom.llm.near_duplicates import drop_near_duplicates
from patchloom.llm.packing import pack_documents
from patchloom.llm.queries import resolve_tokenizer_path
from patchloom.llm.substrings import remove_repeated_passages
from patchloom.llm.warc import resolve_revisits
from tests.builders import to_multiset
from tests.llm.corpora import make_materialized_df, text, add_conflicting_columns

TASK_BYTES = 20_000
HOT_KEY_ROW = (500, f"{text(0, 60)} end")
NORMAL_ROWS = [(doc_id, text(doc_id, 60)) for doc_id in range(400)]
SKEWED_ROWS = [
    *NORMAL_ROWS,
    NORMAL_ROWS[1],
    *[HOT_KEY_ROW] * 400,
    *[(None, None)] * 400,
]


@pytest.fixture(scope="module")
def docs(spark):
    return make_materialized_df(spark, SKEWED_ROWS)


def test_assign_blocks_bounds_block_size_and_preserves_rows(docs):
    assigned_rows = assign_blocks(docs, TASK_BYTES)[0].collect()
    assert Counter((row.doc_id, row.text) for row in assigned_rows) == Counter(
        SKEWED_ROWS
    )
    block_sizes = Counter()
    for row in assigned_rows:
        block_sizes[row.block] += len(row.text or "")
    assert max(block_sizes.values()) < 1.5 * TASK_BYTES


def test_deduplicates_hot_keys_and_keeps_all_other_rows(docs):
    assert to_multiset(deduplicate_hot_keys(docs, TASK_BYTES)) == Counter(
        [*NORMAL_ROWS, NORMAL_ROWS[1], HOT_KEY_ROW, (None, None)]
    )


def test_removes_same_passage_from_every_hot_key_row(docs):
    cleaned_df = remove_repeated_passages(
        add_conflicting_columns(docs), block_bytes=TASK_BYTES
    )
    expected = [
        (doc_id, "end" if doc_id == 500 else doc_text or "")
        for doc_id, doc_text in SKEWED_ROWS
    ]
    assert to_multiset(cleaned_df, "doc_id", "text") == Counter(expected)


def test_packs_every_hot_key_row(docs):
    chunks = pack_documents(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), pool_bytes=TASK_BYTES
    ).collect()
    first_chunks = [chunk for chunk in chunks if chunk.start == 0]
    assert Counter(chunk.doc_id for chunk in first_chunks) == Counter(
        doc_id for doc_id, _ in SKEWED_ROWS
    )
    assert sum(chunk.length for chunk in chunks) == sum(
        chunk.doc_tokens for chunk in first_chunks
    )


def test_task_count_scales_with_blocks_beyond_shuffle_partitions(spark):
    docs = make_materialized_df(spark, [*NORMAL_ROWS, HOT_KEY_ROW])
    cleaned = remove_repeated_passages(
        docs, block_bytes=1500, sketch_width=1 << 14, fan_out=4
    )
    chunks = pack_documents(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), pool_bytes=1500
    )
    cleaned, chunks = (
        df.withColumn("task", spark_partition_id()).collect()
        for df in (cleaned, chunks)
    )
    assert sorted((row.doc_id, row.text) for row in cleaned) == [
        *NORMAL_ROWS,
        (500, "end"),
    ]
    assert sorted(chunk.doc_id for chunk in chunks if chunk.start == 0) == [
        *range(400),
        500,
    ]
    for rows in (cleaned, chunks):
        assert len({row.task for row in rows}) > int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )


def test_drops_near_duplicate_hot_key_rows(docs):
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(docs), tile_bytes=TASK_BYTES
    )
    assert to_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [*NORMAL_ROWS, (None, None)]
    )


def test_flags_every_contaminated_hot_key_row(spark, docs):
    benchmark_df = make_materialized_df(
        spark, [(1, text(0, 30))], "item_id long, text string"
    )
    flagged_df = flag_contamination(docs, benchmark_df, shelf_bytes=TASK_BYTES)
    assert to_multiset(flagged_df, "doc_id", "contaminated") == Counter(
        (doc_id, doc_id in (0, 500)) for doc_id, _ in SKEWED_ROWS
    )


def test_hot_key_captures_are_numbered_and_distributed_across_archives(spark):
    exclusive_payload = b"o" * 1000
    shared_payload = b"s" * 1000
    small_payload = b"small"
    rows = (
        [(1, "a", exclusive_payload)] * 300
        + [(2, None, shared_payload)] * 30
        + [(3, "c", shared_payload)]
        + [(None, None, small_payload)] * 60
    )
    captures_df = make_materialized_df(
        spark, rows, "page_id long, url string, payload binary"
    )
    resolved_df = resolve_revisits(captures_df, archive_bytes=TASK_BYTES)
    records = resolved_df.withColumn("archive", spark_partition_id()).collect()

    expected = [
        (1, 1, None, exclusive_payload),
        (3, 1, None, shared_payload),
        *((1, copy_number, 1, None) for copy_number in range(2, 301)),
    ]
    expected += [(2, copy_number, 3, None) for copy_number in range(1, 31)] + [
        (None, copy_number, None, small_payload) for copy_number in range(1, 61)
    ]
    actual = (
        (row.page_id, row.copy, row.original and row.original.page_id, row.payload)
        for row in records
    )
    assert Counter(actual) == Counter(expected)
    assert max(Counter(row.archive for row in records).values()) < 100
