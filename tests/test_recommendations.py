"""Tests for the install plan against brute force, suggestions on held-out listings, and supersedence edge cases."""

from collections import Counter
from random import Random

import pytest

from patchloom.analytics import supersedence
from patchloom.analytics.search import note_search
from patchloom.analytics.similarity import missing_product_suggestions, similar_products
from patchloom.schema import PRODUCT_LISTS
from tests.brute_force import greedy_cover_picks, group_into_sets
from tests.builders import (
    assert_matches_sql,
    to_multiset,
    make_bulletin,
    entry,
    query_shared_relations,
    make_remediation,
    read_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def tangled_dir(tmp_path_factory):
    """Write a long supersedence chain ending in a cycle, a fork, and a second feed with the same IDs and reversed edges."""
    edges = [(f"FX{n + 1}", f"FX{n}") for n in range(40)]
    edges += [("FX38", "FX40"), ("left", "FX3; left,, unknown "), ("right", "FX3")]
    entries = [
        entry(f"CVE-{n // 2}", Remediations=[make_remediation(new, supersedes=old)])
        for n, (new, old) in enumerate(edges)
    ]
    reversed_entries = [
        entry(
            f"CVE-{n}",
            Remediations=[
                make_remediation(f"FX{n}", supersedes=f"FX{n + 1}"),
                make_remediation(f"FX{n + 1}"),
            ],
        )
        for n in range(30)
    ]
    documents = [
        make_bulletin(1, entries),
        make_bulletin(2, reversed_entries, feed_id=2),
    ]
    return write_tables(tmp_path_factory.mktemp("tangled"), bulletins=documents)


@pytest.mark.parametrize(
    "query",
    [
        supersedence.latest_superseding_fix,
        supersedence.cumulative_fix_coverage,
        supersedence.supersedence_cycles,
        supersedence.patch_bundles,
    ],
    ids=lambda query: query.__name__,
)
def test_long_chains_and_cycles_are_fully_traversed(spark, tangled_dir, query):
    assert_matches_sql(query(spark, tangled_dir), query, tangled_dir)


@pytest.mark.parametrize("data", ["medium_dir", "messy_dir", "tangled_dir"])
def test_install_plan_matches_greedy_set_cover(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = """
        SELECT l.feed_id, newer, cve, product_id FROM lineage l JOIN fixes f ON f.feed_id = l.feed_id AND fix_id = older
        WHERE cve IS NOT NULL AND product_id IS NOT NULL
    """
    coverage_by_feed = group_into_sets(
        (feed_id, (fix_id, tuple(pair)))
        for feed_id, fix_id, *pair in query_shared_relations(data_dir, sql)
    )
    expected = [
        (feed_id, step, *pick)
        for feed_id, coverage in coverage_by_feed.items()
        for step, pick in enumerate(
            greedy_cover_picks(group_into_sets(coverage)), start=1
        )
    ]
    assert to_multiset(supersedence.patch_install_plan(spark, data_dir)) == Counter(
        expected
    )


def test_similar_products_finds_all_pairs(spark, medium_dir):
    assert_matches_sql(
        similar_products(spark, medium_dir), similar_products, medium_dir
    )


def test_suggestions_recover_held_out_listings(spark, medium_dir, tmp_path):
    products_by_cve = group_into_sets(
        ((feed_id, cve), product)
        for feed_id, product, cve in query_shared_relations(
            medium_dir, "FROM product_cves"
        )
    )
    rng = Random(1)
    eligible_keys = sorted(
        key for key, products in products_by_cve.items() if len(products) > 2
    )
    held_out = {
        key: rng.choice(sorted(products_by_cve[key]))
        for key in rng.sample(eligible_keys, len(eligible_keys) // 5)
    }
    documents = read_rows(medium_dir, "bulletins")
    for document in documents:
        for vuln in filter(None, document["vulnerability"] or []):
            for record in (
                record
                for name in PRODUCT_LISTS
                for record in vuln[name] or []
                if record
            ):
                held_out_product = held_out.get((document["feed_id"], vuln["CVE"]))
                record["ProductID"] = [
                    product
                    for product in record["ProductID"] or []
                    if product != held_out_product
                ]

    rows = missing_product_suggestions(
        spark, write_tables(tmp_path, bulletins=documents)
    ).collect()
    hits = [
        held_out[row.feed_id, row.cve] == row.product_id
        for row in rows
        if (row.feed_id, row.cve) in held_out
    ]
    assert sum(hits) / len(held_out) > 0.4
    assert sum(hits) / len(hits) > 0.4


def test_suggestions_exclude_products_marked_not_affected(spark, tmp_path):
    entries = [entry(f"both-{n}", ["100", "200"]) for n in range(8)]
    entries += [
        entry("silent"),
        entry("denied", ProductStatuses=[{"ProductID": ["200"], "Type": 4}]),
    ]
    data_dir = write_tables(
        tmp_path,
        bulletins=[
            make_bulletin(1, entries),
            make_bulletin(2, [entry("elsewhere")], feed_id=2),
        ],
    )
    suggestions_df = missing_product_suggestions(spark, data_dir)
    assert to_multiset(suggestions_df, "cve", "product_id", "because_of") == {
        ("silent", "200", "100"): 1
    }


def test_search_accepts_custom_terms_and_does_not_truncate_notes(spark, tmp_path):
    entries = [
        entry("far", Notes=[{"Value": "filler " * 20_000 + "RACE"}]),
        entry("near", Title={"Value": "racer"}),
    ]
    data_dir = write_tables(tmp_path, bulletins=[make_bulletin(1, entries)])
    assert to_multiset(
        note_search(spark, data_dir, ["Race", "race", "lock"]), "cve", "matched_terms"
    ) == {("far", 1): 1}
    with pytest.raises(ValueError, match="search terms"):
        note_search(spark, data_dir, ["two words"])
