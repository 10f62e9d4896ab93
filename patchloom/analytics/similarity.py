"""Similarity and co-occurrence analysis of products and feeds, based on shared vulnerabilities."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr

from patchloom.operators.overlap import find_overlapping_sets
from patchloom.plans.listings import (
    AFFECTED_FIELDS,
    IS_AFFECTED,
    FIX_FIELDS,
    get_affected_products,
    get_fix_records,
    explode_product_listings,
)
from patchloom.schema import REMEDIATIONS, THREATS
from patchloom.sources.scratch import materialize
from patchloom.sources.tables import load_latest_copies

MIN_SHARED_CVES = 3
MIN_PRODUCT_CVES = 5
MIN_SIMILARITY = Fraction(7, 10)
MIN_FEED_SIMILARITY = Fraction(3, 10)
MIN_LIKELIHOOD = 0.7

_MENTION_FIELDS = (
    *AFFECTED_FIELDS,
    f"{THREATS}.ProductID",
    f"{REMEDIATIONS}.ProductID",
)


def mine_cooccurrence_rules(
    affected: DataFrame,
    min_shared: int = MIN_SHARED_CVES,
    least_containment: Fraction = Fraction(0),
) -> DataFrame:
    """Return each feed's ordered product pairs that share at least ``min_shared`` CVEs, with their CVE counts.

    ``affected`` must contain distinct rows of ``feed_id``, ``cve`` and ``product_id``. A pair's shared CVE count
    must also be at least ``least_containment`` times the size of its smaller CVE set, rounded down.
    """
    members = affected.selectExpr("feed_id", "product_id AS set_id", "cve AS element")
    symmetric_pairs_expr = (
        "stack(2, set_a, set_b, size_a, size_b, set_b, set_a, size_b, size_a)"
    )
    return find_overlapping_sets(
        members, min_shared, least_containment=least_containment, scope=["feed_id"]
    ).selectExpr(
        "feed_id",
        f"{symmetric_pairs_expr} AS (product_a, product_b, cves_a, cves_b)",
        "shared AS shared_cves",
    )


def compute_rules_with_lift(bulletins: DataFrame) -> DataFrame:
    """Compute confidence and lift for the rules from :func:`mine_cooccurrence_rules`.

    Lift is the confidence divided by the fraction of the feed's CVEs that affect ``product_b``.
    """
    affected = materialize(
        get_affected_products(bulletins)
        .select("feed_id", "cve", "product_id")
        .distinct()
    )
    feed_totals = materialize(
        affected.groupBy("feed_id").agg(count_distinct("cve").alias("feed_cves"))
    )
    return (
        mine_cooccurrence_rules(affected)
        .join(feed_totals, "feed_id")
        .selectExpr(
            "feed_id",
            "product_a",
            "product_b",
            "shared_cves",
            "shared_cves / cves_a AS confidence",
            "(shared_cves / cves_a) / (cves_b / feed_cves) AS lift",
        )
    )


def product_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules, with confidence and lift, between products that share vulnerabilities within a feed."""
    return compute_rules_with_lift(load_latest_copies(spark, data_dir, AFFECTED_FIELDS))


def find_similar_products(
    bulletins: DataFrame, min_similarity: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Return product pairs, within or across feeds, whose CVE sets have at least the given Jaccard similarity."""
    members = get_affected_products(bulletins).selectExpr(
        "struct(feed_id, product_id) AS set_id", "cve AS element"
    )
    pairs = find_overlapping_sets(
        materialize(members.distinct()),
        least_similarity=min_similarity,
        least_size=MIN_PRODUCT_CVES,
    )
    return pairs.selectExpr(
        "set_a.feed_id AS feed_a",
        "set_a.product_id AS product_a",
        "set_b.feed_id AS feed_b",
        "set_b.product_id AS product_b",
        "shared AS shared_cves",
        "shared / (size_a + size_b - shared) AS similarity",
    )


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products, within or across feeds, that have nearly the same vulnerabilities and so may share code."""
    return find_similar_products(load_latest_copies(spark, data_dir, AFFECTED_FIELDS))


def find_similar_feeds(
    bulletins: DataFrame, min_similarity: Fraction = MIN_FEED_SIMILARITY
) -> DataFrame:
    """Return feed pairs whose sets of (CVE, fix ID) pairs have at least the given Jaccard similarity.

    The fix ID is included because independent publishers list many of the same CVEs but use different fix IDs.
    """
    fixes = get_fix_records(bulletins).dropna(subset=["cve", "fix_id"])
    members = materialize(
        fixes.selectExpr(
            "feed_id AS set_id", "struct(cve, fix_id) AS element"
        ).distinct()
    )
    return find_overlapping_sets(members, least_similarity=min_similarity).selectExpr(
        "set_a AS feed_a",
        "set_b AS feed_b",
        "shared AS shared_findings",
        "shared / size_a AS share_of_a",
        "shared / size_b AS share_of_b",
    )


def feed_mirrors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feeds that mirror each other and would be double-counted in cross-publisher metrics."""
    return find_similar_feeds(load_latest_copies(spark, data_dir, ("CVE", *FIX_FIELDS)))


def suggest_products(
    bulletins: DataFrame, min_likelihood: float = MIN_LIKELIHOOD
) -> DataFrame:
    """Return, per feed and CVE, the products that are probably affected but are not listed for that CVE.

    Candidates come from co-occurrence rules whose antecedent is an affected product. ``likelihood`` is the highest
    smoothed confidence among those rules, ``(shared_cves + 1) / (cves_a + 1)``. ``because_of`` is the best rule's
    antecedent, ``shared_cves`` is its support count, and ``supporters`` is the number of affected products with a
    matching rule. Products that the feed marks as not affected, or otherwise mentions for the CVE, are excluded.
    """
    mentions = materialize(
        explode_product_listings(bulletins, _MENTION_FIELDS)
        .groupBy("feed_id", "cve", "product_id")
        .agg(expr(f"bool_or{IS_AFFECTED} AS affected"))
    )
    affected = mentions.filter("affected")
    # Smoothing lowers the required overlap by less than one CVE. Rounding down covers that, so no valid rule is pruned.
    min_containment = Fraction(math.floor(min_likelihood * 100), 100)
    rules = (
        mine_cooccurrence_rules(affected, least_containment=min_containment)
        .withColumn("likelihood", expr("(shared_cves + 1) / (cves_a + 1)"))
        .filter(f"likelihood >= {min_likelihood} AND shared_cves < cves_a")
        .withColumnsRenamed({"product_a": "because_of", "product_b": "product_id"})
    )
    return (
        affected.selectExpr("feed_id", "cve", "product_id AS because_of")
        .join(rules.hint("merge"), ["feed_id", "because_of"])
        .join(mentions.hint("merge"), ["feed_id", "cve", "product_id"], "left_anti")
        .groupBy("feed_id", "cve", "product_id")
        .agg(
            expr("max(struct(likelihood, shared_cves, because_of)) AS best"),
            count("*").alias("supporters"),
        )
        .select(
            "feed_id",
            "cve",
            "product_id",
            "best.likelihood",
            "best.because_of",
            "best.shared_cves",
            "supporters",
        )
    )


def missing_product_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest products that are probably affected by a vulnerability but are missing from its bulletin."""
    return suggest_products(load_latest_copies(spark, data_dir, _MENTION_FIELDS))
