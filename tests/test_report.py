"""Tests for the report rules against hand-computed results for a golden bulletin."""

from collections import Counter
from itertools import product

import pytest

from patchloom.equivalent_sql import prepend_shared_ctes
from patchloom.plans import flat_tables, report
from patchloom.plans.report import (
    LEGACY_RULES,
    REPORT_FIELDS,
    STANDARD_RULES,
    ReportSettings,
    build_report,
)
from tests.builders import (
    to_multiset,
    make_bulletin,
    entry,
    make_remediation,
    make_input_df,
    run_sql,
    tree,
)
from tests.golden import GOLDEN_ENTRIES, GOLDEN_PRODUCT_TREE

MATCH_COLUMNS = (
    "CVE",
    "CVSSScoreSets_ProductID",
    "Threats_Description_Value",
    "Remediations_Description_Value",
)


@pytest.fixture(scope="module")
def golden(spark):
    return make_input_df(
        spark,
        "bulletins",
        [make_bulletin(1, GOLDEN_ENTRIES, products=GOLDEN_PRODUCT_TREE)],
    )


def build_report_from_entries(
    spark, entries, settings=STANDARD_RULES, **bulletin_kwargs
):
    return build_report(
        make_input_df(
            spark, "bulletins", [make_bulletin(1, entries, **bulletin_kwargs)]
        ),
        settings,
    )


def test_flat_tables_have_one_row_per_record(golden):
    row_counts = [
        flat_tables.build_child_table(golden, name).count()
        for name in flat_tables.CHILD_LISTS
    ]
    assert row_counts == [5, 3, 2, 8, 9, 11]
    assert flat_tables.build_distinct_remediation_table(golden).count() == 10
    assert (
        flat_tables.build_product_table(golden).count(),
        flat_tables.build_family_table(golden).count(),
    ) == (8, 5)


@pytest.mark.parametrize(
    ("window", "positions"),
    [(None, [0, 1, 2, 3]), ((1, 3), [1, 2]), ((3, 9), [3]), ((2, 2), [])],
)
def test_window_preserves_original_entry_index(golden, window, positions):
    entries_df = flat_tables.build_entry_table(golden, window)
    assert sorted(to_multiset(entries_df, "entry_index", "CVE")) == [
        (position, f"CVE-{position}") for position in positions
    ]


@pytest.mark.parametrize(
    ("settings", "sizes"),
    [
        (LEGACY_RULES, [2, 7, 11, 11, 17, 37, 30]),
        (STANDARD_RULES, [4, 9, 13, 13, 15, 17, 9]),
    ],
)
def test_each_join_produces_expected_row_count(golden, settings, sizes):
    df = report.build_cve_groups(golden, settings)
    row_counts = []
    joins = (
        report.join_scores,
        report.join_revisions,
        report.join_statuses,
        report.join_threats,
    )
    for step in (report.entry_rows, *joins):
        df = step(df)
        row_counts.append(df.count())
    assert [
        *row_counts,
        report.build_wide_table(golden, settings).count(),
        build_report(golden, settings).count(),
    ] == sizes


def test_standard_rules_join_within_each_cve(golden):
    assert to_multiset(build_report(golden), *MATCH_COLUMNS) == {
        ("CVE-0", "100", "T0", "KB0"): 1,
        ("CVE-1", "100", "T1a", "KB1"): 2,
        ("CVE-1", "100", "T1b", "KB1"): 2,
        ("CVE-1", "200", None, "Workaround"): 2,
        ("CVE-2", "100", "T2a", "KB2"): 1,
        ("CVE-2", "100-200", "T2b", "KB2"): 1,
    }


def test_legacy_rules_join_across_cves_and_keep_duplicates(golden):
    cross_cve_rows = product(
        ["CVE-1", "CVE-1", "CVE-2"],
        ["100"],
        ["T1a", "T1b", "T2a"],
        ["KB1", "KB1", "KB2"],
    )
    other_rows = {
        ("CVE-1", "200", None, "Workaround"): 2,
        ("CVE-2", "100-200", "T2b", "KB2"): 1,
    }
    assert to_multiset(build_report(golden, LEGACY_RULES), *MATCH_COLUMNS) == Counter(
        cross_cve_rows
    ) + Counter(other_rows)


@pytest.mark.parametrize("settings", [STANDARD_RULES, LEGACY_RULES])
def test_rows_never_join_across_bulletins(spark, golden, settings):
    two_bulletins_df = make_input_df(
        spark,
        "bulletins",
        [
            make_bulletin(doc_id, GOLDEN_ENTRIES, products=GOLDEN_PRODUCT_TREE)
            for doc_id in (1, 2)
        ],
    )
    single_bulletin_rows = to_multiset(build_report(golden, settings), *MATCH_COLUMNS)
    assert (
        to_multiset(build_report(two_bulletins_df, settings), *MATCH_COLUMNS)
        == single_bulletin_rows + single_bulletin_rows
    )


@pytest.mark.parametrize(
    ("family", "names"), [("Tools", ["Editor"]), ("tools", []), ("Empty", [])]
)
def test_family_filter_is_configurable_and_case_sensitive(golden, family, names):
    assert [
        row.ProductTree_Value
        for row in build_report(golden, ReportSettings(family=family)).collect()
    ] == names


def test_entries_with_same_cve_share_child_records(spark):
    childless_entry = {"CVE": "CVE-1", "Title": {"Value": "again"}}
    report_df = build_report_from_entries(
        spark, [entry("CVE-1"), entry("CVE-2"), None, childless_entry, entry(None)]
    )
    assert to_multiset(report_df, "CVE", "Title_Value") == {
        ("CVE-1", None): 1,
        ("CVE-1", "again"): 1,
        ("CVE-2", None): 1,
    }


def test_deduplication_treats_null_description_as_null_value(spark):
    remediations = [
        make_remediation(None),
        {**make_remediation(None), "Description": None},
        make_remediation(""),
    ]
    report_df = build_report_from_entries(
        spark, [entry("CVE-1", Remediations=remediations)]
    )
    assert to_multiset(report_df, "Remediations_Description_Value") == {
        (None,): 1,
        ("",): 1,
    }


def test_duplicate_product_doubles_rows_and_null_product_id_never_matches(spark):
    duplicated_tree = {
        "Branch": tree(Windows={"100": "OS A", None: "No id"})["Branch"] * 2
    }
    no_product_entry = entry(
        "CVE-2",
        CVSSScoreSets=[{"BaseScore": 1.0}],
        Remediations=[make_remediation("FX", [])],
    )
    assert to_multiset(
        build_report_from_entries(
            spark, [entry("CVE-1"), no_product_entry], products=duplicated_tree
        ),
        "CVE",
    ) == {("CVE-1",): 2}


def test_missing_sections_produce_no_rows(spark):
    documents = [
        make_bulletin(1, None),
        make_bulletin(2, []),
        make_bulletin(3, [entry("CVE-1")], products=None),
    ]
    assert build_report(make_input_df(spark, "bulletins", documents)).isEmpty()


@pytest.mark.parametrize("dedupe", [True, False])
def test_wide_table_joined_by_product_matches_reference_sql(spark, messy_dir, dedupe):
    sql = f"""
        WITH documents AS (SELECT *, doc_id AS copy_id, NULL AS family FROM archive),
        rules AS (SELECT false AS by_cve, {dedupe} AS dedupe),
        $report_relations FROM wide
    """
    bulletins_df = flat_tables.load_documents(spark, messy_dir, REPORT_FIELDS)
    actual = report.build_wide_table(
        bulletins_df, ReportSettings(match="product", dedupe=dedupe)
    ).toArrow()
    expected = run_sql(messy_dir, prepend_shared_ctes(sql)).rename_columns(
        actual.column_names
    )
    sort_keys = [(name, "ascending") for name in actual.column_names]
    assert actual.sort_by(sort_keys).equals(expected.sort_by(sort_keys))


def test_invalid_settings_are_rejected(golden):
    with pytest.raises(ValueError, match="match"):
        ReportSettings(match="family")
    with pytest.raises(ValueError, match="window"):
        build_report(golden, ReportSettings(window=(3, 1)))
