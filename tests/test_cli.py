"""Tests for the command-line interface."""

from datetime import date
from pathlib import Path

import pytest

from patchloom.catalog import LOOKUPS, QUERIES
from patchloom.cli import build_parser, main
from patchloom.functions.periods import period_key_for_date
from tests.builders import (
    body,
    make_bulletin,
    read_csv_rows,
    entry,
    make_response,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_every_query_has_a_documented_command():
    parser = build_parser()
    jobs_doc = Path(__file__).parents[1].joinpath("JOBS.md").read_text(encoding="utf-8")
    for query in (*QUERIES, *LOOKUPS):
        command = query.__name__.replace("_", "-")
        assert (
            parser.parse_args([command, "--input", "in", "--output", "out"]).query
            is query
        )
        assert f"| `{command}`" in jobs_doc
    assert "monthly-report" in parser.format_help()


def test_monthly_report_defaults_to_today_and_applies_options(tmp_path):
    period_key = period_key_for_date(date.today())
    entries = [entry(f"CVE-{number}", ["100", "900"]) for number in range(3)]
    data_dir = write_tables(
        tmp_path / "data",
        bulletin_responses=[make_response(1, body(entries), doc_key=period_key)],
    )
    options = ["--family", "Tools", "--window", "1", "2"]
    assert (
        main(
            ["monthly-report", "--input", data_dir, "--output", str(tmp_path), *options]
        )
        == 0
    )
    (row,) = read_csv_rows(tmp_path / f"report/doc_key={period_key}")
    assert (row["CVE"], row["ProductTree_Value"]) == ("CVE-1", "Editor")


def test_missing_month_fails_and_logs_period_key(empty_dir, tmp_path, caplog):
    assert (
        main(
            [
                "monthly-report",
                "--input",
                empty_dir,
                "--output",
                str(tmp_path),
                "--run-date",
                "2023-03-02",
            ]
        )
        == 1
    )
    assert "2023-Jan" in caplog.text


def test_result_is_printed_or_written_to_output(tmp_path, capsys):
    data_dir = write_tables(
        tmp_path / "data", bulletins=[make_bulletin(1, [entry("CVE-7")])]
    )
    assert main(["vulnerabilities", "--input", data_dir]) == 0
    assert "CVE-7" in capsys.readouterr().out
    assert (
        main(
            [
                "vulnerabilities",
                "--input",
                data_dir,
                "--output",
                str(tmp_path / "out"),
                "--format",
                "csv",
            ]
        )
        == 0
    )
    assert [row["CVE"] for row in read_csv_rows(tmp_path / "out")] == ["CVE-7"]
