"""Test that sketches stay within their error bounds and that stratified sampling is uniform and reproducible."""

from collections import Counter

import pytest

from patchloom.analytics import estimates
from patchloom.sources.tables import load_latest_copies
from tests.brute_force import group_into_sets
from tests.builders import (
    to_multiset,
    make_bulletin,
    entry,
    query_shared_relations,
    make_input_df,
)


@pytest.fixture(params=["messy_dir", "large_dir"])
def data(request):
    return request.getfixturevalue(request.param)


def test_distinct_cve_estimates_are_within_five_percent(spark, data, tmp_path):
    sql = """
        SELECT family, span, count(DISTINCT cve)
        FROM (
            SELECT family, cve, unnest([doc_key, doc_key[:4], 'ALL']) AS span
            FROM affected JOIN leaves USING (doc_id, doc_key, product_id) JOIN months USING (doc_key)
            WHERE family IS NOT NULL
        )
        GROUP BY ALL
    """
    exact_counts = {
        (family, span): cves for family, span, cves in query_shared_relations(data, sql)
    }
    estimated_counts = {
        row[:2]: row.cves
        for row in estimates.approx_distinct_cves(spark, data, str(tmp_path)).collect()
    }
    assert estimated_counts == pytest.approx(exact_counts, rel=0.05, abs=2)
    sketch_keys = to_multiset(
        spark.read.parquet(f"{tmp_path}/cve_sketches"), "family", "doc_key"
    )
    assert sketch_keys == Counter(key for key in exact_counts if "-" in key[1])


def test_quantile_rank_error_is_within_one_percent(spark, data):
    scores = query_shared_relations(
        data,
        "SELECT doc_key, r.BaseScore AS s FROM score_records WHERE is_current AND s BETWEEN 0 AND 10",
    )
    rows = estimates.approx_score_quantiles(spark, data).collect()
    assert {row.doc_key: row.score_sets for row in rows} == Counter(
        key for key, _ in scores
    )
    for row in rows:
        group_scores = [score for key, score in scores if key == row.doc_key]
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in group_scores
            assert (
                sum(score < value for score in group_scores)
                <= (quantile + 0.01) * len(group_scores) + 1
            )
            assert (
                sum(score <= value for score in group_scores)
                >= (quantile - 0.01) * len(group_scores) - 1
            )


def assert_finds_heavy_hitters(rows, exact_counts):
    total = sum(exact_counts.values())
    estimated_counts = {row.cve: row.deliveries for row in rows}
    assert len(estimated_counts) == len(rows) and {
        row.total_deliveries for row in rows
    } == {total}
    assert {
        cve for cve, count in exact_counts.items() if count >= total / 1000
    } <= estimated_counts.keys()
    assert all(
        exact_counts[cve] >= total / 2000 >= abs(count - exact_counts[cve])
        for cve, count in estimated_counts.items()
    )


def test_finds_all_heavy_hitters(spark, data):
    exact_counts = dict(
        query_shared_relations(
            data,
            "SELECT cve, count(*) FROM vuln_updates WHERE cve IS NOT NULL GROUP BY ALL",
        )
    )
    assert_finds_heavy_hitters(
        estimates.approx_busiest_cves(spark, data).collect(), exact_counts
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    cve_expr = """
        CASE
            WHEN id % 1000 = 1 THEN 'just busy' WHEN id % 3000 = 2 THEN 'too quiet' WHEN id % 3 = 0 THEN 'hot'
            ELSE string(id)
        END AS cve
    """
    updates_df = spark.range(0, 300_000, 1, 7).selectExpr(cve_expr)
    assert_finds_heavy_hitters(
        estimates.find_frequent_cves(updates_df).collect(),
        {key: n for (key,), n in to_multiset(updates_df).items()},
    )


def test_samples_up_to_five_distinct_entries_per_stratum(spark, data):
    sql = """
        SELECT doc_key, CASE WHEN s >= 9 THEN 'critical' WHEN s >= 7 THEN 'high' WHEN s >= 4 THEN 'medium'
            WHEN s < 4 THEN 'low' ELSE 'unscored' END, doc_id, entry_index
        FROM (SELECT *, list_max([r.BaseScore FOR r IN e.CVSSScoreSets]) AS s FROM entries WHERE is_current)
    """
    strata = group_into_sets(
        (row[:2], row[2:]) for row in query_shared_relations(data, sql)
    )
    samples = group_into_sets(
        (row[:2], row) for row in estimates.review_sample(spark, data).collect()
    )
    assert samples.keys() == strata.keys()
    for key, members in strata.items():
        sample_size = min(5, len(members))
        assert sorted((row.draw, row.population) for row in samples[key]) == [
            (n + 1, len(members)) for n in range(sample_size)
        ]
        assert (
            len({(row.doc_id, row.entry_index) for row in samples[key]} & members)
            == sample_size
        )


def test_sample_depends_on_seed_but_not_row_order(spark, medium_dir):
    bulletins_df = load_latest_copies(spark, medium_dir, ["CVSSScoreSets"])
    sample = to_multiset(estimates.sample_entries(bulletins_df, 5, seed=0))
    assert sample == to_multiset(
        estimates.sample_entries(bulletins_df.repartition(5), 5, seed=0)
    )
    assert sample != to_multiset(estimates.sample_entries(bulletins_df, 5, seed=1))


def test_sampling_is_uniform_across_entry_positions(spark):
    bulletins = [
        make_bulletin(doc_id, [entry("A")] * 10, doc_key=str(doc_id))
        for doc_id in range(400)
    ]
    position_counts = to_multiset(
        estimates.sample_entries(
            make_input_df(spark, "bulletins", bulletins), 5, seed=0
        ),
        "entry_index",
    )
    # Each count is binomial with n=400 and p=0.5, so its standard deviation is 10.
    assert len(position_counts) == 10 and all(
        abs(count - 200) < 40 for count in position_counts.values()
    )


def test_empty_input_returns_no_heavy_hitters(spark, empty_dir):
    assert estimates.approx_busiest_cves(spark, empty_dir).collect() == []
