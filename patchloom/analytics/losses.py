"""Audits of the records that the report's join rules drop or mismatch."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    explode_outer,
    expr,
    flatten,
    size,
    sort_array,
    transform,
    when,
)

from patchloom.functions.lists import (
    at_least_one,
    flatten_non_null,
    join_distinct_values,
    product_key,
)
from patchloom.functions.tree import get_product_leaves
from patchloom.plans.flat_tables import explode_cve_groups
from patchloom.plans.listings import record_predicate, explode_product_records
from patchloom.schema import DEFAULT_FAMILY, REMEDIATIONS, SCORES, THREATS
from patchloom.sources.tables import load_archive, load_latest_copies

_MATCHED_FIELDS = (
    "CVE",
    *(f"{name}.ProductID" for name in (SCORES, THREATS, REMEDIATIONS)),
)


def _product_id_lists(list_name: str) -> Column:
    """Return an array of non-null product ids for each ``list_name`` record in a CVE's entries."""
    return transform(
        flatten_non_null(f"members.{list_name}"),
        lambda record: array_compact(record["ProductID"]),
    )


def _singleton_product_ids(list_name: str) -> Column:
    """Return the product ids of a CVE's single-product records, which are the only ones the report can match."""
    return flatten(F.filter(_product_id_lists(list_name), lambda ids: size(ids) == 1))


def classify_score_sets(
    bulletins: DataFrame, family: str = DEFAULT_FAMILY
) -> DataFrame:
    """Return one row per score set, with an ``outcome`` stating that it is reported or why it is dropped."""
    named_leaves = F.filter(
        get_product_leaves(family), lambda leaf: leaf["Value"].isNotNull()
    )
    with_ids = bulletins.withColumns(
        {
            "family_ids": get_product_leaves(family)["ProductID"],
            "named_ids": named_leaves["ProductID"],
        }
    )
    remediated_ids = flatten(
        transform(
            flatten_non_null(f"members.{REMEDIATIONS}")["ProductID"], at_least_one
        )
    )
    per_cve = explode_cve_groups(with_ids).withColumns(
        {
            "score_lists": _product_id_lists(SCORES),
            "threatened": _singleton_product_ids(THREATS),
            "remedied": sort_array(remediated_ids),
        }
    )
    # sort_array puts nulls first, so a null product id in any remediation ends up at index 0.
    outcome_expr = """
        CASE
            WHEN cve IS NULL THEN 'no_cve'
            WHEN ids IS NULL OR size(ids) = 0 THEN 'no_product'
            WHEN size(ids) > 1 THEN 'several_products'
            WHEN array_contains(family_ids, ids[0]) IS NOT TRUE THEN 'outside_family'
            WHEN array_contains(named_ids, ids[0]) IS NOT TRUE THEN 'unnamed_product'
            WHEN array_contains(threatened, ids[0])
                THEN if(array_contains(remedied, ids[0]), 'reported', 'no_remediation')
            WHEN size(remedied) > 0 AND get(remedied, 0) IS NULL THEN 'reported_without_threat'
            ELSE 'no_threat'
        END AS outcome
    """
    score_sets = per_cve.selectExpr(
        "*", "posexplode_outer(score_lists) AS (at, ids)"
    ).filter("at IS NOT NULL")
    return score_sets.selectExpr("doc_id", "doc_key", "cve", outcome_expr)


def report_loss_audit(
    spark: SparkSession, data_dir: str, family: str = DEFAULT_FAMILY
) -> DataFrame:
    """Count archived score sets per month by outcome: included in the family's report, or the reason for exclusion."""
    outcomes = classify_score_sets(
        load_archive(spark, data_dir, _MATCHED_FIELDS, tree=True), family
    )
    return outcomes.groupBy("doc_key", "outcome").agg(count("*").alias("score_sets"))


def compute_join_fanout(bulletins: DataFrame) -> DataFrame:
    """Count score-threat-remediation matches per bulletin and product key, with and without CVE in the join key.

    The counts are computed by multiplying group sizes, so the joined rows are never materialized.
    """
    count_columns = {
        "score_sets": SCORES,
        "threats": THREATS,
        "remediations": REMEDIATIONS,
    }
    match_count_expr = " * ".join(count_columns)
    join_keys = when(
        expr(record_predicate(REMEDIATIONS)), col("product_ids")
    ).otherwise(array(product_key("product_ids")))
    return (
        explode_product_records(bulletins, _MATCHED_FIELDS)
        .withColumn("product_key", explode(join_keys))
        .filter("product_key <> ''")
        .groupBy("doc_id", "product_key", "cve")
        .agg(
            *(
                expr(f"count_if{record_predicate(list_name)} AS {column}")
                for column, list_name in count_columns.items()
            )
        )
        .groupBy("doc_id", "product_key")
        .agg(
            *(F.sum(column).alias(column) for column in count_columns),
            expr(f"sum(if(cve IS NULL, 0, {match_count_expr})) AS cve_matches"),
        )
        .selectExpr(
            "doc_id",
            "product_key",
            *count_columns,
            f"{match_count_expr} AS product_matches",
            "cve_matches",
        )
        .filter("product_matches > 0")
        .selectExpr(
            "*", "(product_matches - cve_matches) / product_matches AS mixed_share"
        )
    )


def product_match_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fan-out across unrelated vulnerabilities if threats and fixes were joined on product alone."""
    return compute_join_fanout(load_archive(spark, data_dir, _MATCHED_FIELDS))


def find_orphan_remediations(bulletins: DataFrame) -> DataFrame:
    """Return (CVE, product) pairs with a remediation but no matching score or threat. Only these are shuffled."""
    reason_expr = """
        CASE
            WHEN NOT array_contains(scored, product_id) THEN 'no_score'
            WHEN NOT array_contains(threatened, product_id) THEN 'no_threat'
        END
    """
    return (
        explode_cve_groups(bulletins)
        .withColumns(
            {
                "scored": _singleton_product_ids(SCORES),
                "threatened": _singleton_product_ids(THREATS),
                "remediations": flatten_non_null(f"members.{REMEDIATIONS}"),
            }
        )
        .withColumn("remediation", explode_outer("remediations"))
        .withColumn("product_id", explode("remediation.ProductID"))
        .withColumn("reason", expr(reason_expr))
        .dropna(subset=["cve", "product_id", "reason"])
        .groupBy("doc_id", "cve", "product_id", "reason")
        .agg(
            join_distinct_values("remediation.Description.Value").alias("descriptions")
        )
    )


def orphan_remediations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current remediations that the report drops because they have no matching score or threat."""
    return find_orphan_remediations(
        load_latest_copies(
            spark, data_dir, (*_MATCHED_FIELDS, f"{REMEDIATIONS}.Description")
        )
    )
