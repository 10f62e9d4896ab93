"""Graph analysis of fix supersedence and of vulnerabilities linked by shared fixes. Fix IDs are scoped to a feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, trim

from patchloom.operators.components import connected_components
from patchloom.operators.cover import greedy_set_cover
from patchloom.operators.graph import strongly_connected_components, find_reaching_roots
from patchloom.operators.joins import salted_join
from patchloom.operators.ordered import with_running_total
from patchloom.operators.reach import (
    ReachabilityIndex,
    count_reachable,
    build_reachability_index,
)
from patchloom.plans.flat_tables import entries
from patchloom.plans.listings import FIX_FIELDS, get_fix_records
from patchloom.schema import REMEDIATION_FIX, REMEDIATIONS
from patchloom.sources.scratch import materialize
from patchloom.sources.tables import load_latest_copies

FIX_KEY = ["feed_id", "fix_id"]

_NODE_EXPR = "struct(feed_id, fix_id) AS node"
_CHAIN_FIELDS = ("CVE", *FIX_FIELDS, f"{REMEDIATIONS}.Supercedence")


def _materialize_fixes(bulletins: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the fix records with a non-null ID and the IDs they supersede, materialized because jobs reuse them."""
    records = get_fix_records(bulletins).filter("fix_id IS NOT NULL")
    return materialize(records.select(*FIX_KEY, "Supercedence", *extra_columns))


def _build_edges(fixes: DataFrame) -> DataFrame:
    """Build an edge from each fix (``source``) to each ID it supersedes (``target``), excluding self-loops."""
    raw_edges = fixes.selectExpr(
        "feed_id", "fix_id AS source", "explode(split(Supercedence, '[,;]')) AS target"
    )
    return raw_edges.withColumn("target", trim("target")).filter(
        "target NOT IN ('', source)"
    )


def _compute_reachability(fixes: DataFrame) -> ReachabilityIndex:
    """Build the reachability index over all fixes and the IDs they supersede. Nodes are (feed ID, fix ID) structs."""
    edges = _build_edges(fixes).selectExpr(
        *(f"struct(feed_id, {col} AS fix_id) AS {col}" for col in ("source", "target"))
    )
    return build_reachability_index(
        fixes.selectExpr(_NODE_EXPR).union(edges.select("target")).distinct(), edges
    )


def find_terminal_fixes(bulletins: DataFrame) -> DataFrame:
    """Return, per fix, the number of terminal fixes its supersedence chains lead to and the greatest of their IDs.

    A terminal fix is one that no other fix supersedes.
    """
    fixes = _materialize_fixes(bulletins)
    edges = _build_edges(fixes)
    superseded = edges.select("feed_id", "target").distinct()
    terminal_fixes = fixes.select(*FIX_KEY).subtract(superseded)
    terminal_fixes = terminal_fixes.selectExpr(
        *FIX_KEY, "1L AS final_fixes", "fix_id AS latest_fix_id", "0 AS hops"
    )
    # Left join to keep fixes that have no path to a terminal fix because of a cycle.
    non_terminal_fixes = superseded.join(
        find_reaching_roots(edges, "feed_id"), superseded.columns, "left"
    )
    return terminal_fixes.union(
        non_terminal_fixes.selectExpr(
            "feed_id", "target", "zeroifnull(roots)", "source", "hops"
        )
    )


def latest_superseding_fix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow supersedence chains to find the latest fix to install in place of each older one."""
    return find_terminal_fixes(load_latest_copies(spark, data_dir, _CHAIN_FIELDS))


def compute_fix_coverage(bulletins: DataFrame) -> DataFrame:
    """Count each fix's direct CVEs, the fixes it transitively supersedes, and the distinct CVEs they cover in total."""
    fixes = _materialize_fixes(bulletins, "cve")
    reachability = _compute_reachability(fixes)
    fix_cves = fixes.selectExpr(_NODE_EXPR, "struct(feed_id, cve) AS element")
    members = materialize(
        fix_cves.filter("element.cve IS NOT NULL")
        .distinct()
        .join(reachability.places, "node")
    )
    coverage = count_reachable(reachability, members).join(
        members.groupBy("node").count(), "node", "left"
    )
    return coverage.selectExpr(
        "node.*",
        "zeroifnull(count) AS direct_cves",
        "nodes - 1 AS replaced_fixes",
        "elements AS total_cves",
    )


def cumulative_fix_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vulnerabilities each fix resolves, including those of all the fixes it supersedes."""
    return compute_fix_coverage(load_latest_copies(spark, data_dir, _CHAIN_FIELDS))


def find_cycles(bulletins: DataFrame) -> DataFrame:
    """Return the fixes in supersedence cycles, with each strongly connected component's smallest fix ID and size."""
    component_key = ["feed_id", "component"]
    members = materialize(
        strongly_connected_components(
            _build_edges(_materialize_fixes(bulletins)), "feed_id"
        )
    ).withColumnRenamed("node", "fix_id")
    totals = members.groupBy(*component_key).agg(
        F.min("fix_id").alias("circle_id"), count("*").alias("circle_size")
    )
    return salted_join(members, totals, component_key, salt_by=["fix_id"]).select(
        *FIX_KEY, "circle_id", "circle_size"
    )


def supersedence_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find supersedence cycles, which prevent patch tools from determining the latest fix."""
    return find_cycles(load_latest_copies(spark, data_dir, _CHAIN_FIELDS))


def find_cve_components(bulletins: DataFrame) -> DataFrame:
    """Group CVEs into bundles, the connected components formed by shared fixes.

    Returns one row per CVE with its bundle's smallest CVE ID, CVE count and fix count.
    """
    fix_ids_expr = f"filter({REMEDIATIONS}, record -> record.Type = {REMEDIATION_FIX}).Description.Value"
    cve_fixes = entries(bulletins).selectExpr(
        "feed_id", "CVE AS cve", f"explode_outer({fix_ids_expr}) AS fix_id"
    )
    cve_fixes = materialize(cve_fixes.filter("cve IS NOT NULL"))
    # Linking a fix's CVEs to a single anchor CVE yields the same components as linking every pair.
    anchors = materialize(
        cve_fixes.filter("fix_id IS NOT NULL")
        .groupBy(*FIX_KEY)
        .agg(F.min("cve").alias("anchor"))
    )
    edges = cve_fixes.join(anchors.hint("merge"), FIX_KEY).selectExpr(
        "cve AS source", "anchor AS target"
    )
    fix_counts = cve_fixes.selectExpr("cve", "0 AS fixes").union(
        anchors.selectExpr("anchor", "1")
    )
    members = materialize(
        fix_counts.groupBy("cve")
        .agg(F.sum("fixes").alias("fixes"))
        .join(
            connected_components(edges).withColumnRenamed("node", "cve").hint("merge"),
            "cve",
            "left",
        )
        .withColumn("component", coalesce("component", "cve"))
    )
    totals = members.groupBy("component").agg(
        F.min("cve").alias("bundle_id"),
        count("*").alias("bundle_cves"),
        F.sum("fixes").alias("bundle_fixes"),
    )
    return salted_join(
        members.drop("fixes"), totals, ["component"], salt_by=["cve"]
    ).drop("component")


def patch_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vulnerabilities linked by shared fixes, across publishers, so they can be patched together."""
    return find_cve_components(
        load_latest_copies(spark, data_dir, ("CVE", *FIX_FIELDS))
    )


def build_install_plan(bulletins: DataFrame) -> DataFrame:
    """Return each feed's fixes in the order that greedy set cover selects them for all fixable (CVE, product) pairs.

    A fix covers its own pairs and those of every fix that it supersedes.
    """
    fixes = _materialize_fixes(bulletins, "cve", "ProductID")
    direct_pairs = fixes.selectExpr(
        *FIX_KEY, "cve", "explode(ProductID) AS product_id"
    ).dropna()
    reachability = _compute_reachability(fixes)
    members = direct_pairs.selectExpr(
        _NODE_EXPR, "struct(feed_id, cve, product_id) AS element"
    )
    selected = greedy_set_cover(
        reachability, members.join(reachability.places, "node")
    ).select("node.*", "gain")
    ordered = with_running_total(
        selected.withColumn("rank", -F.col("gain")),
        ["feed_id"],
        ["rank", "fix_id"],
        "gain",
    )
    totals = materialize(selected.groupBy("feed_id").agg(F.sum("gain").alias("total")))
    progress_exprs = [
        "gain AS newly_covered",
        "total - running_total AS still_uncovered",
    ]
    return ordered.join(totals, "feed_id").selectExpr(
        "feed_id", "int(position) AS pick", "fix_id", *progress_exprs
    )


def patch_install_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a small set of fixes per feed that covers every fixable vulnerability on every product."""
    return build_install_plan(
        load_latest_copies(
            spark, data_dir, (*_CHAIN_FIELDS, f"{REMEDIATIONS}.ProductID")
        )
    )
