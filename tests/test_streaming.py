"""Tests that streaming output matches the batch result regardless of arrival order, batching or restarts."""

import time
from itertools import product
from random import Random

import pytest
from patchloom.streaming.alerts import stream_critical_alerts
from patchloom.streaming.notices import stream_stale_reports
from patchloom.streaming.runtime import TriggerConfig
from patchloom.streaming.sequences import stream_score_escalations, stream_update_bursts
from patchloom.streaming.updates import stream_daily_updates, stream_vulnerability_state
from tests.builders import (
    append_rows,
    assert_matches_sql,
    at,
    to_multiset,
    body,
    make_bulletin,
    entry,
    read_rows,
    update,
    write_tables,
)

ONE_FILE_PER_BATCH = TriggerConfig(batch_bytes=1)


def append_table_splits(source_dir, target_dir, tables, split_indices):
    """Shuffle each table's rows into three splits and append the selected splits as one file each."""
    for table in tables:
        rows = read_rows(source_dir, table)
        Random(1).shuffle(rows)
        for split_index in split_indices:
            append_rows(target_dir, table, rows[split_index::3])


def test_stale_notices_are_written_exactly_once_regardless_of_arrival_order(
    spark, messy_dir, tmp_path
):
    data_dir = write_tables(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    for split_indices in ([0], [1, 2], []):
        append_table_splits(
            messy_dir, data_dir, ["report_requests", "bulletins"], split_indices
        )
        assert_matches_sql(
            stream_stale_reports(spark, data_dir, output_dir),
            stream_stale_reports,
            data_dir,
        )


def test_month_skewed_after_first_run_is_spread_across_partitions(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    stream_stale_reports(spark, data_dir, output_dir)
    append_rows(
        data_dir,
        "report_requests",
        [
            {"request_id": request_id, "feed_id": 1, "as_of": at()}
            for request_id in range(40)
        ],
    )
    append_rows(
        data_dir,
        "bulletins",
        [make_bulletin(doc_id, [], hours=1) for doc_id in range(30)],
    )
    notices_df = stream_stale_reports(spark, data_dir, output_dir)
    assert to_multiset(notices_df, "request_id", "doc_id") == dict.fromkeys(
        product(range(40), range(30)), 1
    )
    assert max(to_multiset(notices_df, "_metadata.file_name").values()) < 1200 / 2


def test_salt_grid_is_configurable_but_cannot_change_on_restart(spark, tmp_path):
    requests = [
        {"request_id": request_id, "feed_id": 1, "as_of": at()}
        for request_id in range(9)
    ]
    bulletins = [make_bulletin(doc_id, [], hours=1) for doc_id in range(7)]
    data_dir = write_tables(
        tmp_path / "data", report_requests=requests, bulletins=bulletins
    )
    output_dir = str(tmp_path / "output")
    notices_df = stream_stale_reports(spark, data_dir, output_dir, grid=(5, 3))
    assert to_multiset(notices_df, "request_id", "doc_id") == dict.fromkeys(
        product(range(9), range(7)), 1
    )
    with pytest.raises(ValueError, match="another grid"):
        stream_stale_reports(spark, data_dir, output_dir)
