"""Tests for batch job outputs and their behavior on interruption and rerun."""

import json
import random
from collections import Counter

import pytest
from pyspark.sql.functions import udf
from patchloom.jobs import backfill
from patchloom.jobs.family_export import family_bulletin_export
from patchloom.jobs.merge import bulletin_archive_merge, vulnerability_merge
from patchloom.jobs.normalize import normalize_bulletins
from patchloom.jobs.requests import requested_reports
from patchloom.schema import FEED_MONTH_KEY
from tests.builders import (
    append_rows,
    at,
    to_multiset,
    body,
    make_bulletin,
    entry,
    make_input_df,
    get_query_plan,
    update,
    write_tables,
)


def test_backfill_scans_archive_once_across_all_steps(spark, tmp_path, monkeypatch):
    documents = [
        make_bulletin(doc_id, [entry(key)], doc_key=key)
        for doc_id, key in enumerate(["2022-Jan", "2022-Feb", ""])
    ]
    data_dir = write_tables(tmp_path / "data", bulletins=documents)
    output_dir = str(tmp_path / "output")
    original_replace_months = backfill.replace_months
    writes = []

    def spy_replace_months(df, *args):
        reads_archive = any("bulletins.parquet" in path for path in df.inputFiles())
        writes.append((reads_archive, "PartitionFilters" in get_query_plan(df)))
        return original_replace_months(df, *args)

    monkeypatch.setattr(backfill, "replace_months", spy_replace_months)
    first_result = to_multiset(
        backfill.report_backfill(spark, data_dir, output_dir, months_per_step=1)
    )
    assert writes == [(True, False)] + [(False, True)] * 3
    assert (
        len(first_result) == 3
        and to_multiset(backfill.report_backfill(spark, data_dir, output_dir))
        == first_result
    )


def test_initial_backfill_reads_each_bulletin_once_and_completes_all_months(
    spark, tmp_path
):
    keys = ["2022-Jan", "2022-Jan", "", "a/b=%41"]
    documents = [make_bulletin(1, [entry("A")], doc_key=key) for key in keys] + [
        make_bulletin(2, None, doc_key="2022-Feb")
    ]
    data_dir = write_tables(tmp_path / "data", bulletins=documents)
    output_dir = str(tmp_path / "output")
    read_count = spark.sparkContext.accumulator(0)
    count_reads_udf = udf(
        lambda: read_count.add(1) or True, "boolean"
    ).asNondeterministic()
    result_df = backfill.backfill(
        spark.read.parquet(f"{data_dir}/bulletins.parquet").filter(count_reads_udf()),
        output_dir,
    )
    assert read_count.value == len(documents)
    assert to_multiset(result_df, "doc_key") == Counter((key,) for key in keys)
    assert backfill.get_completed_months(spark, output_dir) == {*keys, "2022-Feb"}


def test_backfill_does_not_write_null_doc_key_to_empty_key_partition(spark, tmp_path):
    documents = [
        make_bulletin(1, [entry("A")], doc_key=""),
        make_bulletin(2, [entry("B")], doc_key=None),
    ]
    with pytest.raises(AttributeError):
        backfill.backfill(make_input_df(spark, "bulletins", documents), str(tmp_path))
    assert not list(tmp_path.glob("doc_key=*"))


def test_backfill_of_empty_archive_completes_no_months(spark, empty_dir, tmp_path):
    assert backfill.report_backfill(spark, empty_dir, str(tmp_path)).isEmpty()
    assert backfill.get_completed_months(spark, str(tmp_path)) == set()


def test_each_request_gets_report_rows_or_unserved_reason(spark, tmp_path):
    documents = [
        make_bulletin(1, [entry("A", ["100", "200", "900"])], hours=1),
        make_bulletin(2, [entry("B")], hours=3),
    ]
    request_params = [
        (at(1), None),
        (at(2), "Tools"),
        (at(3), None),
        (at(3), ""),
        (at(0), None),
        (None, None),
    ]
    requests = [
        {"request_id": request_id, "feed_id": 1, "as_of": as_of, "family": family}
        for request_id, (as_of, family) in enumerate(request_params)
    ]
    data_dir = write_tables(
        tmp_path / "data", bulletins=documents, report_requests=requests
    )
    summary_rows = (
        requested_reports(spark, data_dir, str(tmp_path))
        .orderBy("request_id")
        .collect()
    )
    assert [row[2:] for row in summary_rows] == [
        (1, 2),
        (1, 1),
        (2, 1),
        (2, 0),
        (None, None),
        (None, None),
    ]
    report_rows = to_multiset(
        spark.read.parquet(f"{tmp_path}/reports"), "request_id", "ProductTree_Value"
    )
    assert report_rows == Counter(
        [(0, "OS A"), (0, "OS B"), (1, "Editor"), (2, "OS A")]
    )
    reasons = to_multiset(
        spark.read.parquet(f"{tmp_path}/unserved"), "request_id", "reason"
    )
    assert reasons == Counter([(4, "no_bulletin_by_then"), (5, "no_run_date")])


def test_normalize_rerun_overwrites_only_loaded_month_partitions(spark, tmp_path):
    output_dir = str(tmp_path / "tables")
    documents = [
        make_bulletin(1, [entry("A")]),
        make_bulletin(2, [entry("B", ["100", "200"])], doc_key="2022-May"),
    ]
    normalize_bulletins(
        spark, write_tables(tmp_path / "first", bulletins=documents), output_dir
    )
    reissue_dir = write_tables(
        tmp_path / "second", bulletins=[make_bulletin(3, [{"CVE": "C"}])]
    )
    counts = {
        row[:2]: row.row_count
        for row in normalize_bulletins(spark, reissue_dir, output_dir).collect()
    }
    assert (counts["2022-Apr", "vulnerabilities"], counts["2022-Apr", "scores"]) == (
        1,
        0,
    )
    assert counts["2022-May", "scores"] == 2
    scores = to_multiset(
        spark.read.parquet(f"{output_dir}/scores"),
        "doc_id",
        "CVSSScoreSets_CVE",
        "CVSSScoreSets_ProductID",
    )
    assert scores == {(2, "B", "100"): 1, (2, "B", "200"): 1}


def test_normalize_writes_one_file_per_month_partition(spark, tmp_path):
    months = ["2022-Jan", "2022-Feb"]
    for doc_id in range(3):
        append_rows(
            tmp_path,
            "bulletins",
            [make_bulletin(doc_id, [entry("A")], doc_key=key) for key in months],
        )
    normalize_bulletins(spark, str(tmp_path), str(tmp_path / "tables"))
    assert len(list(tmp_path.glob("tables/scores/doc_key=*/*.parquet"))) == len(months)


def test_family_export_filters_bulletin_to_selected_family(spark, tmp_path):
    entries = [
        entry("other", ["900"]),
        entry("mixed", ["200", "900", "200"], Notes=[None, {"Value": "kept"}]),
    ]
    documents = [
        make_bulletin(1, entries),
        make_bulletin(2, None, feed_id=2, products=None),
    ]
    family_bulletin_export(
        spark,
        write_tables(tmp_path / "data", bulletins=documents),
        str(tmp_path / "out"),
    )
    lines = [
        line
        for file in tmp_path.glob("out/doc_key=2022-Apr/*.json")
        for line in file.read_bytes().splitlines()
    ]
    populated_doc, empty_doc = sorted(
        map(json.loads, lines), key=lambda document: document["doc_id"]
    )
    assert [
        family["Name"] for family in populated_doc["ProductTree"]["Branch"][0]["Items"]
    ] == ["Windows"]
    (exported_entry,) = populated_doc["Vulnerability"]
    assert (exported_entry["CVE"], exported_entry["Remediations"][0]["ProductID"]) == (
        "mixed",
        ["200", "200"],
    )
    assert [note and note["Value"] for note in exported_entry["Notes"]] == [
        None,
        "kept",
    ]
    assert (empty_doc["ProductTree"], empty_doc["Vulnerability"]) == (None, None)
