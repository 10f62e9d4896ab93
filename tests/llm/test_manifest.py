"""Test the Merkle manifest against reference trees built level by level in memory."""

from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from patchloom.llm.manifest import (
    audit,
    build_manifest,
    verify_presented_rows,
    compute_root_from_proof,
)
from patchloom.sources.scratch import materialize
from tests.builders import to_multiset
from tests.llm.corpora import (
    make_edge_case_rows,
    make_materialized_df,
    add_conflicting_columns,
)

DOCS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def nulls_first_key(value):
    return value is not None, value


def tree(nodes, fan_out):
    """Return the Merkle root and each leaf's proof: its left and right siblings at every level."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for leaf_index, proof in enumerate(proofs):
            group_index, position = divmod(leaf_index // leaves_per_node, fan_out)
            proof.append(
                (
                    "".join(sibling_groups[group_index][:position]),
                    "".join(sibling_groups[group_index][position + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            digest(*siblings) for siblings in sibling_groups
        ], leaves_per_node * fan_out
    return nodes[0], proofs


def brute_force_manifest(rows, fan_out):
    leaves_by_lang = defaultdict(list)
    for row in rows:
        leaf = digest(
            *(
                "-" if value is None else f"{len(str(value).encode())}:{value}"
                for value in row
            )
        )
        leaves_by_lang[nulls_first_key(row[2])].append((nulls_first_key(row[0]), leaf))
    sorted_groups = [sorted(leaves_by_lang[lang]) for lang in sorted(leaves_by_lang)]
    subtrees = [tree([leaf for _, leaf in group], fan_out) for group in sorted_groups]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], fan_out)
    for group, (subroot, leaf_proofs), subroot_proof in zip(
        sorted_groups, subtrees, subroot_proofs
    ):
        for ((_, doc_id), leaf), leaf_proof in zip(group, leaf_proofs):
            yield doc_id, leaf, subroot, root, (*leaf_proof, *subroot_proof)


def make_subtree_boundary_rows():
    """Build groups at boundary sizes: a single leaf, a full subtree, and a full subtree plus or minus one leaf."""
    group_sizes = {
        None: 1,
        "": 2,
        "a": 8,
        "b": 9,
        "c": 27,
        "d": 28,
        "e": 63,
        "f": 64,
        "\U0001f600": 65,
        "￮": 513,
    }
    rows = [
        (i * 7919 % 1013 - 9, "web", lang, i, f"Text {i}")
        for lang, n in group_sizes.items()
        for i in range(n)
    ]
    return rows + [
        (doc_id, None, "odd", None, doc_text)
        for doc_id, doc_text in make_edge_case_rows()
    ]


@pytest.mark.parametrize("fan_out, levels", [(8, 3), (8, 0), (3, 2)])
def test_matches_brute_force(spark, many_partitions, fan_out, levels):
    rows = make_subtree_boundary_rows()
    docs = add_conflicting_columns(
        make_materialized_df(spark, rows, DOCS_SCHEMA)
    ).selectExpr("*", "1 AS tree", "2 AS leaf", "3 AS place")
    manifest_df = build_manifest(
        docs, carry=["tree", "leaf"], fan_out=fan_out, partition_levels=levels
    )
    manifest_rows = manifest_df.withColumn(
        "folded", compute_root_from_proof("leaf", "proof")
    ).collect()
    actual = Counter(
        (row.doc_id, row.leaf, row.subroot, row.root, tuple(map(tuple, row.proof)))
        for row in manifest_rows
    )
    assert actual == Counter(brute_force_manifest(rows, fan_out))
    assert all(row.folded == row.root and row.tree == 1 for row in manifest_rows)


def test_single_row_is_its_own_root_and_empty_input_gives_empty_manifest(spark):
    docs = make_materialized_df(spark, [(1, None, None, 0, "")], DOCS_SCHEMA)
    leaf = digest("1:1--1:00:")
    assert build_manifest(docs).collect() == [(1, leaf, leaf, leaf, [])]
    assert build_manifest(docs.limit(0)).collect() == []


def test_only_unchanged_rows_pass_verification(spark):
    versions = [
        ("Text", "Text"),
        ("Text", "text"),
        (None, None),
        (None, ""),
        ("", None),
        ("é", "é"),
    ]
    rows = [
        (doc_id, "web", "en" if doc_id % 2 else None, 4, *pair)
        for doc_id, pair in enumerate(versions)
    ]
    docs = make_materialized_df(spark, rows, f"{DOCS_SCHEMA}, verified string")
    result_rows = verify_presented_rows(docs, {"text": "verified"}).collect()
    assert {row.doc_id: row.verified for row in result_rows} == {
        doc_id: old == new for doc_id, (old, new) in enumerate(versions)
    }
    assert {row[:4] for row in result_rows} == {
        row[:4] for row in brute_force_manifest([row[:5] for row in rows], 8)
    }
    with pytest.raises(ValueError, match="no leaf covers"):
        verify_presented_rows(docs, {"title": "verified"})


def test_audit_reports_status_per_doc_id(spark):
    rows = [(doc_id, "web", "en", 4, "Text") for doc_id in range(6)]
    manifest_df = materialize(
        build_manifest(make_materialized_df(spark, rows, DOCS_SCHEMA))
    )
    # Deliberately corrupted: one row is modified, one duplicated, one removed and one added, and one proof is truncated.
    tampered_rows = [
        rows[0],
        (1, "web", "en", 4, "text"),
        rows[2],
        rows[2],
        rows[4],
        rows[5],
        (6, "web", "en", 4, "Text"),
    ]
    tampered_manifest_df = manifest_df.selectExpr(
        "doc_id", "leaf", "if(doc_id = 5, array(), proof) AS proof"
    )
    expected_statuses = [
        "intact",
        "altered",
        "altered",
        "missing",
        "intact",
        "altered",
        "unlisted",
    ]
    assert to_multiset(
        audit(
            make_materialized_df(spark, tampered_rows, DOCS_SCHEMA),
            tampered_manifest_df,
            manifest_df.first().root,
        )
    ) == Counter(enumerate(expected_statuses))
