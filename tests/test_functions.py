"""Tests for column expressions."""

from datetime import date, timedelta
from decimal import ROUND_CEILING, Decimal
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, timestamp_micros

from patchloom.functions import lists, periods, scores
from patchloom.functions.text import distinct_words
from patchloom.functions.versions import version_sort_key


def evaluate(spark, function, data_type, values):
    df = spark.createDataFrame([(values,)], f"items array<{data_type}>").select(
        explode("items").alias("value")
    )
    return [row[0] for row in df.select(function(col("value"))).collect()]


def assert_function_results(spark, function, data_type, cases):
    assert evaluate(spark, function, data_type, [value for value, _ in cases]) == [
        expected for _, expected in cases
    ]


def test_period_key_uses_thirty_day_lookback_not_previous_month(spark):
    cases = [
        (date(2022, 5, 15), "2022-Apr"),
        (date(2022, 5, 31), "2022-May"),
        (date(2023, 3, 2), "2023-Jan"),
        (date(2023, 3, 3), "2023-Feb"),
        (date(2024, 3, 1), "2024-Jan"),
        (date(2024, 3, 2), "2024-Feb"),
        (date(2023, 1, 10), "2022-Dec"),
        (None, None),
    ]
    assert_function_results(spark, periods.period_key, "date", cases)


def test_period_key_for_date_matches_column_expression(spark):
    days = [date(2023, 1, 1) + timedelta(days=offset) for offset in range(731)]
    assert_function_results(
        spark,
        periods.period_key,
        "date",
        [(day, periods.period_key_for_date(day)) for day in days],
    )


def test_utc_date_ignores_session_time_zone(spark):
    cases = [
        (0, date(1970, 1, 1)),
        (-1, date(1969, 12, 31)),
        (86_399_999_999, date(1970, 1, 1)),
        (None, None),
    ]
    assert_function_results(
        spark,
        lambda micros: periods.utc_date(timestamp_micros(micros)),
        "bigint",
        cases,
    )


def test_month_start_is_null_for_malformed_keys(spark):
    malformed_keys = [
        "2022-apr",
        "2022-April",
        " 2022-Apr",
        "2022-Apr\n",
        "22-Apr",
        "",
        None,
    ]
    assert_function_results(
        spark,
        periods.month_start,
        "string",
        [("2022-Apr", date(2022, 4, 1)), *((k, None) for k in malformed_keys)],
    )


def test_month_keys_sort_chronologically():
    keys = ["", "2022-Jan", "2022-Apr", "2022-Dec", "2022-odd", "2023-Feb"]
    assert sorted(reversed(keys), key=periods.calendar_order) == keys


def test_leading_date_is_null_for_invalid_dates(spark):
    cases = [
        ("2024-02-29T08:00", date(2024, 2, 29)),
        ("2023-02-29", None),
        ("2022-4-1", None),
        (" 2022-04-01", None),
    ]
    assert_function_results(spark, periods.leading_date, "string", cases)


def test_product_key_preserves_order_and_duplicates(spark):
    cases = [
        (["2", None, "1-3", "2"], "2; 1-3; 2"),
        ([], ""),
        ([None], ""),
        (None, None),
    ]
    assert_function_results(spark, lists.product_key, "array<string>", cases)
    assert_function_results(
        spark,
        lambda ids: lists.product_key(lists.fill_missing_lists(ids)),
        "array<string>",
        [(None, "")],
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(["a", "b", "A", "", None])), min_size=5
    )
)
def test_group_by_field_matches_filtering_per_key(spark, key_lists):
    records = [
        keys and [(key, index) for index, key in enumerate(keys)] for keys in key_lists
    ]
    grouped = evaluate(
        spark,
        lambda _: lists.group_by_field("value", "k"),
        "array<struct<k: string, n: int>>",
        records,
    )
    for items, groups in zip(records, grouped):
        expected = {
            key: [item for item in items if item[0] == key] for key, _ in items or []
        }
        assert len(groups) == len(expected)
        assert {
            group[0].k: [tuple(item) for item in group] for group in groups
        } == expected


def test_version_sort_key_parses_numeric_components(spark):
    cases = [
        ("1.10", [1, 10]),
        ("2", [2, 0]),
        ("007.0", [7, 0]),
        ("999999999", [999999999, 0]),
    ]
    cases += [
        (text, None) for text in ("1.2.3", "1234567890", "1.", "1\n", "٣", "", None)
    ]
    assert_function_results(
        spark, lambda text: version_sort_key(text, 2), "string", cases
    )


def test_severity_bands_include_lower_bound(spark):
    cases = [
        (11.0, "critical"),
        (9.0, "critical"),
        (7.0, "high"),
        (4.0, "medium"),
        (-1.0, "low"),
        (None, "unscored"),
    ]
    assert_function_results(spark, scores.severity, "double", cases)


def test_vector_score_matches_published_cvss_scores(spark):
    cases = [
        ("CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:U/C:H/I:H/A:H", 9.8),
        ("CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:C/C:H/I:H/A:H", 10.0),
        ("CVSS:3.1/AV:N/AC:L/PR:N/UI:R/S:C/C:L/I:L/A:N/E:U", 6.1),
        ("CVSS:3.1/AV:L/AC:L/PR:L/UI:N/S:U/C:H/I:H/A:H", 7.8),
        ("CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:C/C:N/I:N/A:N", 0.0),
        ("CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:U/C:H/I:H/A:Hx", None),
    ]
    assert_function_results(spark, scores.vector_score, "string", cases)


def reference_cvss_score(av, ac, pr, ui, scope, *impacts):
    def get_weight(weights, metric_value):
        return Decimal(str(weights[metric_value]))

    impact_complements = [
        1 - get_weight(scores.IMPACT, metric_value) for metric_value in impacts
    ]
    impact_subscore = (
        1 - impact_complements[0] * impact_complements[1] * impact_complements[2]
    )
    exploitability = (
        Decimal("8.22")
        * get_weight(scores.ATTACK_VECTOR, av)
        * get_weight(scores.ATTACK_COMPLEXITY, ac)
    )
    exploitability *= get_weight(scores.USER_INTERACTION, ui)
    if scope == "U":
        raw_score = Decimal("6.42") * impact_subscore + exploitability * get_weight(
            scores.PRIVILEGES, pr
        )
    else:
        impact = (
            Decimal("7.52") * (impact_subscore - Decimal("0.029"))
            - Decimal("3.25") * (impact_subscore - Decimal("0.02")) ** 15
        )
        raw_score = Decimal("1.08") * (
            impact + exploitability * get_weight(scores.PRIVILEGES_IF_SCOPE_CHANGED, pr)
        )
    rounded_score = (
        min(raw_score, Decimal(10))
        .quantize(Decimal("0.00001"))
        .quantize(Decimal("0.1"), ROUND_CEILING)
    )
    return float(rounded_score) if impact_subscore else 0.0


def test_vector_score_matches_decimal_reference_for_all_vectors(spark):
    template = scores.VECTOR_LAYOUT.replace("x", "{}")
    all_vectors = product("NALP", "LH", "NLH", "NR", "UC", "HLN", "HLN", "HLN")
    assert_function_results(
        spark,
        scores.vector_score,
        "string",
        [(template.format(*v), reference_cvss_score(*v)) for v in all_vectors],
    )


@pytest.mark.parametrize("padding", [0, 100_000])
def test_distinct_words_strips_markup_and_tokenizes_full_text(spark, padding):
    text = "<p>Heap heap</p> 1 < 2 " + "heap " * padding + "Été 教育"
    assert_function_results(
        spark, distinct_words, "string", [(text, ["heap", "1", "2", "été", "教育"])]
    )
