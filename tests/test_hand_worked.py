"""Test the analytics queries on a small synthetic archive against hand-computed results.

The archive covers a tie between bulletin copies, a duplicate and a null CVE, scores on severity band boundaries, a
missing month, a renamed product, and builds and revisions whose numeric and lexicographic orders differ.
"""

from collections import Counter
from datetime import date

import pytest

from patchloom.analytics import (
    downloads,
    exposure,
    fixes,
    history,
    losses,
    payload,
    quality,
    rollups,
    search,
    similarity,
)
from tests.builders import (
    at,
    to_multiset,
    body,
    make_bulletin,
    entry,
    make_remediation,
    make_response,
    tree,
    write_tables,
)

JAN, FEB, MAR = "2022-Jan", "2022-Feb", "2022-Mar"
JAN_1, FEB_1, MAR_1 = (date(2022, month, 1) for month in (1, 2, 3))


def make_product_record(type_code, product_ids, description=None):
    return {
        "Type": type_code,
        "ProductID": product_ids,
        "Description": {"Value": description},
    }


def make_score_sets(*pairs):
    return [
        {"ProductID": product_ids, "BaseScore": score} for product_ids, score in pairs
    ]


FIRST_FIX = {
    "FixedBuild": "2.1.100",
    "Date": "2022-01-11T08:00:00",
    "RestartRequired": {"Value": "Yes"},
}
SECOND_FIX = {"FixedBuild": "2.1.99.5", "AffectedFiles": [{"FileName": "core.dll"}]}
A = {
    "CVE": "A",
    "CVSSScoreSets": make_score_sets((["100"], 9.0), (["100", "200"], 7.0)),
    "Threats": [
        make_product_record(0, ["100"], " Code Execution"),
        make_product_record(3, ["100", "200", "900"], "Important"),
        make_product_record(1, None, "Disclosed:No; Exploited:No"),
    ],
    "ProductStatuses": [
        make_product_record(3, ["100", "900"]),
        make_product_record(4, ["900"]),
    ],
    "Remediations": [
        make_remediation("F1")
        | FIRST_FIX
        | {"AffectedFiles": [{"FileName": " Core.DLL"}]},
        make_product_record(0, []),
    ],
    "RevisionHistory": [
        {"Number": "1.10", "Date": "2022-01-01"},
        {"Number": "1.9", "Date": "2022-01-05"},
    ],
    "Acknowledgments": [{"Name": "Ada "}, {"Name": "Anonymous"}],
}
ENTRY_A_DUPLICATE = {
    "CVE": "A",
    "Threats": [make_product_record(1, [], "Exploited:Yes")],
    "ProductStatuses": [make_product_record(None, ["100"])],
    "Remediations": [make_remediation("F2", ["100", "777"]) | SECOND_FIX],
}
B = {
    "CVE": "B",
    "CVSSScoreSets": make_score_sets((["100"], 4.0), (["200"], None)),
    "RevisionHistory": [{"Number": "1", "Date": "2022-03-01"}],
    "Acknowledgments": [{"Name": "ADA"}],
}
ENTRY_A_MARCH = {"CVE": "A", "ProductStatuses": [make_product_record(3, ["100"])]}
BULLETINS = [
    make_bulletin(1, [entry("A", score=4.0), entry("G")], 1, JAN),
    make_bulletin(2, [A, ENTRY_A_DUPLICATE, entry(None, score=11.0)], 1, JAN),
    make_bulletin(
        3,
        [B, ENTRY_A_MARCH],
        1,
        MAR,
        hours=5,
        products=tree(Windows={"100": "OS A2", "300": None}),
    ),
    make_bulletin(
        4,
        [
            entry(
                "A",
                score=3.9,
                Remediations=[make_remediation("F1")],
                Acknowledgments=[{"Name": "Bo"}],
            )
        ],
        2,
        JAN,
        hours=-1,
    ),
]
RESPONSES = [
    *[make_response(1, None, 1, FEB, hours=1, status=500)] * 2,
    make_response(2, None, 1, FEB, hours=1, status=None),
    make_response(
        3,
        body([{"a": {"b": 1}, "a_b": [None], "e": {}}, None], {}),
        1,
        JAN,
        hours=2,
        status=399,
    ),
    make_response(4, body([]), 1, JAN, hours=3, status=400),
]
TYPE_CODE_LABELS = {
    "ProductStatuses": {3: "affected", 4: "not affected"},
    "Threats": {0: "impact", 1: "exploit status", 3: "severity"},
    "Remediations": {0: "workaround", 2: "fix"},
}
JSON_PATHS_BY_TYPE = {
    "object": [
        "ProductTree",
        "Vulnerability[]",
        "Vulnerability[].a",
        "Vulnerability[].e",
    ],
    "array": ["Vulnerability", "Vulnerability[].a_b"],
    "null": ["Vulnerability[]", "Vulnerability[].a_b[]"],
    "number": ["Vulnerability[].a.b"],
}

EXPECTED_ROWS_BY_QUERY = {
    downloads.missing_months: [(1, FEB, 2, at(1), None)],
    downloads.download_outages: [
        (1, 1, at(1), at(1), 2, at(2)),
        (4, 1, at(3), at(3), 1, None),
    ],
    payload.payload_schema_drift: [
        (path, json_type, 1, 1, at(2), at(2))
        for json_type in JSON_PATHS_BY_TYPE
        for path in JSON_PATHS_BY_TYPE[json_type]
    ],
    payload.raw_entry_fields: [
        (3, 0, "a_b", "number", None, 1.0),
        (3, 0, "a_b", "array", None, 1.0),
    ],
    exposure.product_exposure: [
        (1, JAN, "A", "100", "Windows", "OS A", 9.0, " Code Execution", "F1; F2"),
        (1, JAN, "A", "200", "Windows", "OS B", 7.0, None, None),
        (1, JAN, "A", "900", "Tools", "Editor", None, None, None),
        (1, MAR, "A", "100", "Windows", "OS A2", None, None, None),
        (1, MAR, "B", "100", "Windows", "OS A2", 4.0, None, None),
        (1, MAR, "B", "200", None, None, None, None, None),
        (2, JAN, "A", "100", "Windows", "OS A", 3.9, None, "F1"),
    ],
    exposure.unfixed_vulnerabilities: [
        (1, "A", "200", 7.0, 1, True),
        (1, "A", "900", None, 1, True),
        (1, "B", "100", 4.0, 1, False),
        (1, "B", "200", None, 1, False),
    ],
    exposure.exploit_status: [
        (1, JAN, "A", 2, False, True),
        *(
            (*key, 0, None, None)
            for key in [(1, MAR, "A"), (1, MAR, "B"), (2, JAN, "A")]
        ),
    ],
    exposure.product_statuses: [
        (2, "A", "100", "affected; unknown", False),
        (2, "A", "900", "affected; not affected", True),
        (3, "A", "100", "affected", False),
    ],
    fixes.fix_priority: [
        (1, JAN, "F1", 1, 1, 9.0, True, 1),
        (1, JAN, "F2", 1, 2, 9.0, False, 2),
        (2, JAN, "F1", 1, 1, 3.9, False, 1),
    ],
    fixes.required_builds: [
        (1, "100", "2.1.100", 2, "F1"),
        (1, "777", "2.1.99.5", 1, "F2"),
    ],
    fixes.affected_file_index: [(1, "core.dll", 1, 2, 2)],
    fixes.time_to_fix: [(1, 2, 1, 10.0, 10, 10)],
    fixes.open_backlog: [
        (1, JAN_1, 1, 0, 1),
        (1, date(2022, 1, 11), 0, 1, 0),
        (1, MAR_1, 1, 0, 1),
    ],
    history.latest_revision: [
        (2, "A", 2, "1.10", "2022-01-01", None),
        (3, "B", 1, "1", "2022-03-01", None),
    ],
    history.reissue_diff: [
        (2, "A", 1, "changed", 4.0, None),
        (2, "G", 1, "removed", 5.0, None),
    ],
    history.product_name_history: [
        (1, "100", JAN_1, MAR_1, "OS A", 1),
        (1, "100", MAR_1, None, "OS A2", 1),
        (2, "100", JAN_1, None, "OS A", 1),
        *((feed_id, "200", JAN_1, None, "OS B", 1) for feed_id in (1, 2)),
        *((feed_id, "900", JAN_1, None, "Editor", 1) for feed_id in (1, 2)),
    ],
    losses.report_loss_audit: [
        (JAN, "reported", 4),
        (JAN, "several_products", 1),
        (JAN, "no_cve", 1),
        (MAR, "no_threat", 1),
        (MAR, "outside_family", 1),
    ],
    losses.product_match_fanout: [
        (1, "100", 2, 2, 2, 8, 2, 0.75),
        (2, "100", 2, 2, 3, 12, 2, 0.8333333333),
        (4, "100", 1, 1, 1, 1, 1, 0.0),
    ],
    losses.orphan_remediations: [(2, "A", "777", "no_score", "F2")],
    rollups.family_severity_rollup: [
        ("month", "Windows", JAN, 1, 1, 0, 0, 0, 0),
        ("month", "Windows", MAR, 2, 0, 0, 1, 0, 1),
        ("month", "Tools", JAN, 1, 0, 0, 0, 0, 1),
        ("family", "Windows", "ALL", 2, 1, 0, 1, 0, 0),
        ("family", "Tools", "ALL", 1, 0, 0, 0, 0, 1),
        ("total", "ALL", "ALL", 2, 1, 0, 1, 0, 0),
    ],
    rollups.top_products_by_month: [
        (JAN, 1, 1, "100", "OS A", 1, 1),
        (JAN, 2, 1, "200", "OS B", 0, 1),
        (JAN, 3, 1, "900", "Editor", 0, 1),
        (JAN, 4, 2, "100", "OS A", 0, 1),
        (MAR, 1, 1, "100", "OS A2", 0, 2),
        (MAR, 2, 1, "200", None, 0, 1),
    ],
    rollups.impact_matrix: [
        (1, "100", 1, 0, 0, 0, 0, 0, 0, 0, 1),
        (2, "100", 0, 0, 0, 0, 0, 0, 0, 1, 1),
    ],
    rollups.product_monthly_trend: [
        *(
            (*product, JAN_1, 1, None, 1.0, 1)
            for product in [(1, "100"), (1, "200"), (1, "900"), (2, "100")]
        ),
        *((1, product, FEB_1, 0, -1, 0.5, 1) for product in ("100", "200")),
        (1, "100", MAR_1, 2, 2, 1.0, 2),
        (1, "200", MAR_1, 1, 1, 0.6666666667, 2),
    ],
    rollups.cve_across_feeds: [("A", 2, at(-1), 2, 3.9, 3.9)],
    quality.bulletin_validation: [
        (1, 0, 0, 0, 0, 0, 0, 0, True),
        (2, 1, 1, 1, 0, 1, 0, 0, False),
        (3, 0, 0, 1, 0, 0, 1, 0, False),
        (4, 0, 0, 0, 0, 0, 0, 0, True),
    ],
    quality.unknown_product_ids: [
        (2, "777", False, 1, None, None),
        (3, "200", False, 1, 2, "OS B"),
    ],
    quality.severity_label_check: [
        (1, "important", band, 1) for band in ("critical", "high", "unscored")
    ],
    search.researcher_credits: [(2022, "ada", 2, 1, 1), (2022, "bo", 1, 1, 2)],
    similarity.feed_mirrors: [(1, 2, 1, 0.5, 1.0)],
}


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    type_codes = [
        {"list_name": name, "code": code, "label": TYPE_CODE_LABELS[name][code]}
        for name in TYPE_CODE_LABELS
        for code in TYPE_CODE_LABELS[name]
    ]
    data_dir = tmp_path_factory.mktemp("hand")
    return write_tables(
        data_dir,
        bulletins=BULLETINS,
        bulletin_responses=RESPONSES,
        type_codes=type_codes,
    )


@pytest.mark.parametrize(
    "query", EXPECTED_ROWS_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_hand_computed_rows(spark, data, query):
    assert to_multiset(query(spark, data)) == Counter(EXPECTED_ROWS_BY_QUERY[query])


def test_change_feed_retracts_old_rows_and_inserts_new_rows(spark, data):
    changes = to_multiset(
        history.report_change_feed(spark, data),
        "CVE",
        "Remediations_Description_Value",
        "row_change",
    )
    # Two revisions times three statuses give six rows, each counted once for both entries of the duplicate CVE.
    assert changes == {
        ("A", "FX1", -1): 1,
        ("G", "FX1", -1): 1,
        ("A", "F1", 2): 6,
        ("A", "F2", 2): 6,
    }


def test_product_cooccurrence_requires_at_least_three_shared_cves(spark, tmp_path):
    products_by_cve = {"A": "xyz", "B": "xyz", "C": "xy", "D": "x", "E": "w"}
    entries = [entry(cve, products) for cve, products in products_by_cve.items()] + [
        entry("A", "xyz"),
        entry(None, "xyz"),
    ]
    rules_df = similarity.product_cooccurrence(
        spark, write_tables(tmp_path, bulletins=[make_bulletin(1, entries)])
    )
    assert to_multiset(rules_df) == Counter(
        [(1, "x", "y", 3, 0.75, 1.25), (1, "y", "x", 3, 1.0, 1.25)]
    )
