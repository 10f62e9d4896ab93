"""Build and verify a table's Merkle manifest: a root hash that commits to every row, and per-row inclusion proofs.

Each group of rows has its own tree, and the group roots are the leaves of a top-level tree. A tree's leaves are split
into aligned *partitions*, each a complete subtree hashed within a single row. Higher levels are computed with a
butterfly exchange: in round r, partitions whose indices differ only in digit r exchange their current roots, and each
such set computes the common ancestor independently. Every partition therefore ends up with the root and all sibling
hashes on its path to it. No top-down pass is needed, and no exchange involves more partitions than the fan-out.

Digests are SHA-256 in lower-case hex, and each parent node is the digest of its children's concatenated digests.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    zeroifnull,
)

from patchloom.llm.documents import alias_passthrough_columns
from patchloom.operators.nested import quoted
from patchloom.operators.ordered import with_running_total
from patchloom.sources.scratch import materialize, materialize_with_count

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_ADDED_COLUMNS = ("leaf", "subroot", "root", "proof")
_DIGEST_CHARS = 64
# A proof has one step per level, holding the concatenated sibling digests to the left and right of the node.
_EMPTY_PROOF_SQL = "CAST(array() AS array<struct<before: string, after: string>>)"


def leaf_digest(fields: Sequence[Column]) -> Column:
    """Hash a row's fields, encoding each as ``<byte length>:<text>``, or as ``-`` if null."""
    string_fields = [field.cast("string") for field in fields]
    length_prefixed = (
        concat(octet_length(text).cast("string"), lit(":"), text)
        for text in string_fields
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest root only if both are unmodified."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def _leaf_digest_from_columns(fields: Sequence[str]) -> Column:
    return leaf_digest([col(quoted(name)) for name in fields])


def _proof_step_sql(digests: str, index: str) -> str:
    """Return SQL for the proof step of the node at zero-based ``index`` in the concatenated sibling ``digests``."""
    before = f"left({digests}, {_DIGEST_CHARS} * {index})"
    after = f"substring({digests}, {_DIGEST_CHARS} * ({index} + 1) + 1)"
    return f"named_struct('before', {before}, 'after', {after})"


def _assign_positions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``place``, each row's zero-based position within its ``tree``. A tree may span any number of tasks."""
    numbered = with_running_total(
        df.withColumn("one", lit(1)), ["tree"], order_by, "one"
    )
    return numbered.select(*df.columns, (col("position") - 1).alias("place"))


def _build_partition_subtrees(
    leaves: DataFrame, fan_out: int, levels: int
) -> DataFrame:
    """Return each ``part`` of a ``tree`` with its root as ``node`` and its ``members`` with proofs up to that root."""
    sibling_groups = f"transform(sequence(1, size(up.nodes), {fan_out}), at -> concat_ws('', slice(up.nodes, at, {fan_out})))"
    parent_level = f"struct(transform({sibling_groups}, run -> sha2(run, 256)) AS nodes, concat(up.runs, array({sibling_groups})) AS runs)"
    leaf_level = (
        "struct(members.leaf AS nodes, CAST(array() AS array<array<string>>) AS runs)"
    )

    def build_subtree_sql(result_sql: str) -> str:
        # A single remaining node is still hashed at each level, unless it is the root of the whole tree.
        merge_fn = (
            f"(up, level) -> if(part = 0 AND size(up.nodes) = 1, up, {parent_level})"
        )
        return f"aggregate(array_repeat(0, {levels}), {leaf_level}, {merge_fn}, top -> {result_sql})"

    ancestor_index = f"int(at div bigint(pow({fan_out}, level)))"
    proof_step = _proof_step_sql(
        f"own[{ancestor_index} div {fan_out}]", f"({ancestor_index} % {fan_out})"
    )
    member_with_proof = f"struct(member.leaf, member.carried, transform(top.runs, (own, level) -> {proof_step}) AS steps)"
    members = sort_array(collect_list(struct("place", "leaf", "carried")))
    partitions = leaves.groupBy(
        "tree", expr(f"place div {fan_out**levels} AS part")
    ).agg(members.alias("members"))
    node = build_subtree_sql("top.nodes[0]")
    members = build_subtree_sql(
        f"transform(members, (member, at) -> {member_with_proof})"
    )
    return partitions.selectExpr(
        "tree", "part", f"{node} AS node", f"{members} AS members"
    )


def _butterfly_merge(partitions: DataFrame, fan_out: int) -> DataFrame:
    """Merge the subtree roots of each ``tree``, giving every ``part`` the tree root as ``node`` and proof ``steps``.

    A tree's last subtree may have fewer partitions than its siblings. It is padded with placeholder partitions so
    that every partition has an exchange partner there in later rounds. There are fewer placeholders than real
    partitions, and they are included in the output.
    """
    nodes, max_part = materialize_with_count(
        partitions.select("tree", "part", "node"), zeroifnull(F.max("part"))
    )
    nodes = nodes.withColumn("steps", expr(_EMPTY_PROOF_SQL))
    stride = 1
    while stride <= max_part:
        siblings = sort_array(collect_list(struct("digit", "node", "steps"))).alias(
            "offers"
        )
        is_first_subtree = f"base < {stride * fan_out}"
        is_root = f"{is_first_subtree} AND size(offers) = 1"
        nodes = (
            nodes.withColumn("digit", expr(f"(part div {stride}) % {fan_out}"))
            .groupBy("tree", expr(f"part - digit * {stride} AS base"))
            .agg(siblings)
            .selectExpr("*", "concat_ws('', offers.node) AS run")
            .selectExpr(
                "*",
                f"explode(sequence(0, if({is_first_subtree}, size(offers), {fan_out}) - 1)) AS digit",
            )
            .selectExpr(
                "tree",
                f"base + digit * {stride}L AS part",
                f"if({is_root}, run, sha2(run, 256)) AS node",
                f"concat(get(offers, digit).steps, if({is_root}, {_EMPTY_PROOF_SQL}, array({_proof_step_sql('run', 'digit')}))) steps",
            )
        )
        stride *= fan_out
    return materialize(nodes) if max_part else nodes


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    group_col: str = "lang",
    carry: Sequence[str] = (),
    fan_out: int = 8,
    partition_levels: int = 3,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``carry`` columns with its ``leaf``, ``subroot``, ``root`` and ``proof``.

    A leaf is the hash of the row's ``fields``, which are never truncated. Within each ``group_col`` value, leaves are
    sorted by ID and hashed ``fan_out`` at a time, level by level, until only the subroot remains. Subroots are sorted
    by group and combined into the root in the same way. Only digests and the ``carry`` columns, which must be
    sortable, are shuffled, and a task holds one partition of ``fan_out ** partition_levels`` leaves at a time.

    Null groups and IDs sort first, and a null field hashes differently from an empty one. Every row becomes a leaf,
    including duplicates; rows with the same ID are ordered by leaf digest. Other columns are ignored. Empty input
    returns no rows.
    """
    if fan_out < 2 or partition_levels < 0:
        raise ValueError(
            "a tree needs a fan-out of 2 or more, and a partition cannot have fewer levels than none"
        )
    passthrough_cols = list(map(quoted, dict.fromkeys(["doc_id", *carry])))
    aliased_cols, restored_cols = alias_passthrough_columns(
        docs.select(*passthrough_cols), _ADDED_COLUMNS
    )
    leaves = docs.select(
        struct(col(quoted(group_col)).alias("name")).alias("tree"),
        "doc_id",
        _leaf_digest_from_columns(fields).alias("leaf"),
        struct(*aliased_cols).alias("carried"),
    )
    partitions = _build_partition_subtrees(
        materialize(_assign_positions(materialize(leaves), ["doc_id", "leaf"])),
        fan_out,
        partition_levels,
    )
    group_trees = _butterfly_merge(partitions, fan_out)

    subroots = group_trees.filter("part = 0").selectExpr(
        "0 AS tree", "tree AS group", "node"
    )
    subroots = materialize(
        _assign_positions(subroots, ["group"]).withColumnRenamed("place", "part")
    )
    top_tree = _butterfly_merge(subroots, fan_out).join(
        subroots.select("part", "group"), "part"
    )
    partition_proofs = group_trees.join(
        top_tree.selectExpr("group AS tree", "node AS root", "steps AS last"), "tree"
    )
    partition_proofs = partition_proofs.selectExpr(
        "tree", "part", "node AS subroot", "root", "concat(steps, last) AS higher"
    )
    return (
        partitions.join(partition_proofs, ["tree", "part"])
        .selectExpr("inline(members)", "subroot", "root", "higher")
        .selectExpr(
            "carried.*", "leaf", "subroot", "root", "concat(steps, higher) AS proof"
        )
        .select(*restored_cols, *_ADDED_COLUMNS)
    )


def verify_presented_rows(
    docs: DataFrame, presented_cols: Mapping[str, str], fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Build the manifest of ``docs`` and flag whether a second version of each row is ``verified`` by the row's proof.

    ``presented_cols`` maps a subset of ``fields`` to the columns holding the second version, such as the text after a
    step that should be a no-op. ``folded_root`` is the root recomputed from that version's leaf and the proof. Only
    the leaf is passed through with the row, so proofs are not shuffled. Edge cases follow :func:`build_manifest`.
    """
    if unknown_fields := set(presented_cols) - set(fields):
        raise ValueError(f"no leaf covers {sorted(unknown_fields)}")
    with_presented_leaf = docs.withColumn(
        "folded_root",
        _leaf_digest_from_columns([presented_cols.get(name, name) for name in fields]),
    )
    manifest = build_manifest(with_presented_leaf, fields, carry=["folded_root"])
    recomputed = manifest.select(
        "doc_id",
        *_ADDED_COLUMNS,
        compute_root_from_proof("folded_root", "proof").alias("folded_root"),
    )
    return recomputed.withColumn("verified", col("folded_root") == col("root"))


def audit(
    docs: DataFrame,
    manifest: DataFrame,
    trusted_root: str,
    fields: Sequence[str] = FIELDS,
) -> DataFrame:
    """Reconcile a table with its stored manifest and ``trusted_root``, returning a ``status`` for each ``doc_id``.

    An ID is ``unlisted`` if it is only in the table and ``missing`` if it is only in the manifest. Otherwise it is
    ``intact`` if the table has exactly the rows whose proofs verify against the root, counting duplicates, and
    ``altered`` if not.
    """
    has_valid_proof = (
        (compute_root_from_proof("leaf", "proof") == trusted_root)
        .eqNullSafe(True)
        .cast("int")
    )
    table_leaves = docs.select(
        "doc_id", _leaf_digest_from_columns(fields).alias("leaf")
    ).selectExpr("*", "1 AS rows", "0 listed", "0 proven")
    grouped_by_leaf = table_leaves.union(
        manifest.select("doc_id", "leaf", lit(0), lit(1), has_valid_proof)
    ).groupBy("doc_id", "leaf")
    status_sql = """
        CASE
            WHEN sum(listed) = 0 THEN 'unlisted'
            WHEN sum(rows) = 0 THEN 'missing'
            WHEN bool_and(rows = listed AND rows = proven) THEN 'intact'
            ELSE 'altered'
        END AS status
    """
    totals = (F.sum(name).alias(name) for name in ("rows", "listed", "proven"))
    return grouped_by_leaf.agg(*totals).groupBy("doc_id").agg(expr(status_sql))
