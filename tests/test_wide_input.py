"""Test reports on very wide bulletins, months with no rows, and multi-file archives."""

from time import perf_counter

import pytest

from patchloom.analytics.exposure import product_exposure
from patchloom.plans.flat_tables import build_distinct_remediation_table
from patchloom.plans.report import build_report, build_wide_table
from tests.builders import (
    at,
    to_multiset,
    body,
    make_bulletin,
    entry,
    make_remediation,
    make_input_df,
    get_query_plan,
    tree,
)


def test_wide_bulletin_joins_threats_remediations_and_names_on_product_id(spark):
    product_ids = [str(i) for i in range(20_000)]
    vulnerability = entry(
        "A",
        product_ids,
        Remediations=[
            make_remediation("FX1", [*product_ids[100:], "unscored"]),
            make_remediation("general", []),
        ],
    )
    vulnerability["Threats"] = vulnerability["Threats"][50:]
    product_tree = tree(
        Windows={product_id: f"OS {product_id}" for product_id in product_ids[:-10]}
    )
    bulletins_df = make_input_df(
        spark, "bulletins", [make_bulletin(1, [vulnerability], products=product_tree)]
    )
    expected = [(product_id, None, None) for product_id in product_ids[:50]] + [
        (product_id,) * 3 for product_id in product_ids[100:]
    ]
    columns = ["CVSSScoreSets_ProductID", "Threats_ProductID", "Remediations_ProductID"]
    assert to_multiset(build_wide_table(bulletins_df), *columns) == dict.fromkeys(
        [*expected, (None, None, "unscored")], 1
    )
    report_rows = to_multiset(build_report(bulletins_df), *columns, "ProductTree_Value")
    assert report_rows == {(*row, f"OS {row[0]}"): 1 for row in expected[:-10]}


def test_remediation_deduplication_scales_linearly_with_product_count(spark):
    def measure_runtime(product_count):
        product_ids = [str(i) for i in range(product_count)]
        vulnerability = {
            "CVE": "A",
            "Remediations": [
                make_remediation("FX1", product_ids),
                make_remediation("FX1", product_ids[::-1]),
                make_remediation("FX2", ["0"]),
            ],
        }
        remediations_df = build_distinct_remediation_table(
            make_input_df(spark, "bulletins", [make_bulletin(1, [vulnerability])])
        )
        start_time = perf_counter()
        assert to_multiset(remediations_df, "Remediations_ProductID") == {
            (product_id,): 1 + (product_id == "0") for product_id in product_ids
        }
        return perf_counter() - start_time

    # With 8x the products, a quadratic pairwise comparison would take 64x as long.
    assert 16 * measure_runtime(4_000) > measure_runtime(32_000)


def test_exposure_selects_latest_versions_only_once(spark, small_dir):
    assert get_query_plan(product_exposure(spark, small_dir)).count("ReadSchema") == 2
