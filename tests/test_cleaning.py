"""Tests for bulletin cleaning: nested output structure, quarantined entries and the downstream report."""

from patchloom.jobs.cleaning import clean_bulletins
from patchloom.plans.report import REPORT_FIELDS, build_report
from patchloom.sources.tables import load_archive
from tests.builders import (
    DEFAULT_PRODUCT_TREE,
    to_multiset,
    make_bulletin,
    entry,
    make_remediation,
    read_rows,
    write_tables,
)


def with_affected_files(record, *file_names):
    return {**record, "AffectedFiles": [{"FileName": name} for name in file_names]}


def test_merges_and_splits_entries_into_one_report_row_per_product(spark, tmp_path):
    multi_product_entry = entry(
        " cve-b ",
        ["100", "200"],
        Remediations=[
            with_affected_files(
                make_remediation("FX1", ["200", None, "100"]), "a", None
            )
        ],
    )
    multi_product_entry |= {
        "CVSSScoreSets": [{"ProductID": ["100", "200"], "BaseScore": 5.0}, None],
        "Title": {},
    }
    duplicate_entry = entry(
        "CVE-B",
        ["100"],
        Title={"Value": "Overflow"},
        Remediations=[with_affected_files(make_remediation("FX1"), "b", "a")],
    )
    duplicate_entry["Threats"] += [
        {"ProductID": None, "Description": {}},
        {"ProductID": [None]},
    ]
    entries = [
        None,
        multi_product_entry,
        entry("  "),
        {"CVE": "CVE-A"},
        duplicate_entry,
        entry(None),
    ]
    data_dir = write_tables(
        tmp_path / "data", bulletins=[make_bulletin(1, entries), make_bulletin(2, None)]
    )

    counts = clean_bulletins(spark, data_dir, f"{tmp_path}/clean").collect()
    assert counts == [
        (1, "CVE-B", 0, "Overflow", 0, 0, 0, 2, 3, 2, 3),
        (1, "CVE-A", 1, None, *[0] * 7),
    ]
    first, second = sorted(
        read_rows(tmp_path / "clean", "bulletins"), key=lambda row: row["doc_id"]
    )
    fixes = first["vulnerability"][0]["Remediations"]
    assert [
        (*fix["ProductID"], *(file["FileName"] for file in fix["AffectedFiles"]))
        for fix in fixes
    ] == [
        ("200", "a"),
        ("100", "a", "b"),
    ]
    assert (
        first["producttree"] == DEFAULT_PRODUCT_TREE and second["vulnerability"] == []
    )

    (original, _), quarantined = read_rows(data_dir, "bulletins"), read_rows(
        tmp_path / "clean", "quarantine"
    )
    assert quarantined == [
        {"doc_id": 1, "entry_index": index, "entry": original["vulnerability"][index]}
        for index in (0, 2, 5)
    ]
    report_df = build_report(
        load_archive(spark, f"{tmp_path}/clean", REPORT_FIELDS, tree=True)
    )
    assert to_multiset(report_df, "CVE", "ProductTree_Value") == {
        ("CVE-B", "OS A"): 1,
        ("CVE-B", "OS B"): 1,
    }


def test_cleaning_is_idempotent(spark, messy_dir, tmp_path):
    clean_bulletins(spark, messy_dir, f"{tmp_path}/once")
    clean_bulletins(spark, f"{tmp_path}/once", f"{tmp_path}/twice")
    first_pass, second_pass = (
        {row["doc_id"]: row for row in read_rows(tmp_path / subdir, "bulletins")}
        for subdir in ("once", "twice")
    )
    assert (
        first_pass == second_pass and read_rows(tmp_path / "twice", "quarantine") == []
    )
