"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from patchloom.analytics import downloads, fixes, quality
from patchloom.jobs.normalize import build_flat_tables as all_flat_tables
from patchloom.plans import flat_tables
from patchloom.plans.report import (
    LEGACY_RULES,
    REPORT_FIELDS,
    STANDARD_RULES,
    build_report,
)
from patchloom.schema import ALL_ENTRY_FIELDS
from patchloom.sources.tables import load_archive
from tests.builders import get_query_plan


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def get_read_schemas(df) -> list[str]:
    return re.findall(r"^ReadSchema: (.*)", get_query_plan(df), re.MULTILINE)


def assert_single_pass_plan(df):
    assert get_plan_operators(df).count("Scan") == 1
    assert set(get_plan_operators(df)) <= {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
        "Generate",
    }


@pytest.mark.parametrize("settings", [STANDARD_RULES, LEGACY_RULES])
def test_report_is_single_pass_with_column_pruning_and_predicate_pushdown(
    spark, small_dir, settings
):
    report_df = build_report(
        load_archive(spark, small_dir, REPORT_FIELDS, tree=True), settings
    )
    assert_single_pass_plan(report_df)
    assert not re.search(
        "Notes|Acknowledgments|AffectedFiles", get_read_schemas(report_df)[0]
    )
    assert "EqualTo(doc_key,2022-Apr)" in get_query_plan(
        report_df.filter("doc_key = '2022-Apr'")
    )


def test_latest_snapshot_lookup_reads_only_keys_and_nested_fields_are_pruned(
    spark, small_dir
):
    key_schema, content_schema = sorted(
        get_read_schemas(fixes.open_backlog(spark, small_dir)), key=len
    )
    assert (
        key_schema
        == "struct<doc_id:bigint,feed_id:bigint,doc_key:string,fetched_at:timestamp>"
    )
    assert (
        "RevisionHistory:array<struct<Date:string>>,Remediations:array<struct<Type:bigint,Date:string>>"
        in content_schema
    )


def test_each_flat_table_reads_only_its_source_field(spark, small_dir):
    for table_df in all_flat_tables(
        load_archive(spark, small_dir, ALL_ENTRY_FIELDS, tree=True)
    ).values():
        (read_schema,) = get_read_schemas(table_df)
        assert (
            sum(
                name in read_schema
                for name in (*flat_tables.CHILD_LISTS, "producttree", "CWE")
            )
            == 1
        )


def test_body_column_is_pruned_when_only_status_is_needed(spark, small_dir):
    assert "body" not in "".join(
        get_read_schemas(downloads.missing_months(spark, small_dir))
    )
