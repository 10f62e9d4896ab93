"""Data quality checks for bulletins and the effect of defects on the report."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    collect_set,
    count,
    explode,
    expr,
    get,
    lit,
    sort_array,
    try_element_at,
    when,
)

from patchloom.functions.lists import flatten_non_null, length, let
from patchloom.functions.scores import is_on_scale, severity, vector_score
from patchloom.functions.text import normalized
from patchloom.functions.tree import get_product_leaves
from patchloom.operators.joins import having_keys_of
from patchloom.operators.nested import with_column_evaluated_once
from patchloom.operators.ordered import as_of_join
from patchloom.plans.flat_tables import entries, build_product_table
from patchloom.plans.listings import (
    field_paths,
    record_predicate,
    explode_product_listings,
    explode_product_records,
)
from patchloom.schema import (
    NOTES,
    PRODUCT_LISTS,
    REMEDIATIONS,
    SCORES,
    STATUSES,
    THREAT_SEVERITY,
    THREATS,
)
from patchloom.sources.scratch import materialize
from patchloom.sources.tables import load_archive, load_latest_copies, load_type_codes

TYPED_LISTS = (NOTES, STATUSES, THREATS, REMEDIATIONS)
SCORE_TOLERANCE = 0.001

_VALIDATED_FIELDS = (
    "CVE",
    *field_paths(SCORES, "ProductID", "BaseScore"),
    *(f"{name}.Type" for name in TYPED_LISTS),
)
_MENTION_FIELDS = ("CVE", *(f"{name}.ProductID" for name in PRODUCT_LISTS))
_SEVERITY_FIELDS = (
    "CVE",
    *field_paths(SCORES, "ProductID", "BaseScore"),
    *field_paths(THREATS, "ProductID", "Type", "Description.Value"),
)


def _count_duplicate_values(values: Column) -> Column:
    """Count the distinct non-null values that occur more than once in an array."""

    def find_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values, lambda value, index: value == get(sorted_values, index + 1)
        )

    return length(array_distinct(let(sort_array(values), find_duplicates)))


def validate(bulletins: DataFrame, type_codes: DataFrame) -> DataFrame:
    """Count each bulletin's defects without exploding its arrays, and flag whether it is valid."""

    def count_unknown_types(list_name: str) -> Column:
        types = flatten_non_null(f"vulnerability.{list_name}")["Type"]
        known_codes = try_element_at("codes", lit(list_name))
        return length(
            F.filter(
                types, lambda code: ~array_contains(known_codes, code).eqNullSafe(True)
            )
        )

    codes = type_codes.groupBy("list_name").agg(collect_set("code").alias("known"))
    codes = codes.agg(
        expr("map_from_entries(collect_list(struct(list_name, known)))")
    ).scalar()
    helper_cols = {
        "codes": codes,
        "scores": flatten_non_null(f"vulnerability.{SCORES}"),
        "leaves": get_product_leaves(),
    }
    defects = {
        "null_cves": length(expr("filter(vulnerability.CVE, cve -> cve IS NULL)")),
        "repeated_cves": _count_duplicate_values(col("vulnerability.CVE")),
        "bad_scores": length("scores")
        - length(F.filter("scores.BaseScore", is_on_scale)),
        "productless_scores": length("scores")
        - length(
            expr("filter(scores.ProductID, ids -> exists(ids, id -> id IS NOT NULL))")
        ),
        "unknown_types": reduce(add, map(count_unknown_types, TYPED_LISTS)),
        "broken_leaves": length(
            expr("filter(leaves, leaf -> leaf.ProductID IS NULL OR leaf.Value IS NULL)")
        ),
        "repeated_products": _count_duplicate_values(col("leaves.ProductID")),
    }
    has_content = (length("vulnerability") > 0) & (length("leaves") > 0)
    defect_counts = bulletins.withColumns(helper_cols).withColumns(
        {**defects, "has_content": has_content}
    )
    return defect_counts.selectExpr(
        "doc_id", *defects, f"has_content AND {' + '.join(defects)} = 0 AS is_valid"
    )


def bulletin_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every archived bulletin for defects that silently drop or duplicate report rows."""
    return validate(
        load_archive(spark, data_dir, _VALIDATED_FIELDS, tree=True),
        load_type_codes(spark, data_dir),
    )


def find_unnamed_products(bulletins: DataFrame) -> DataFrame:
    """Return the products a bulletin references but does not name, with a ``mentions`` count and ``in_tree`` flag."""
    named_leaves = F.filter(
        get_product_leaves(), lambda leaf: leaf["Value"].isNotNull()
    )
    with_ids = bulletins.withColumns(
        {
            "named_ids": named_leaves["ProductID"],
            "tree_ids": get_product_leaves()["ProductID"],
        }
    )
    return (
        explode_product_records(with_ids, _MENTION_FIELDS)
        .withColumn("product_id", explode("product_ids"))
        .filter(
            "product_id IS NOT NULL AND array_contains(named_ids, product_id) IS NOT TRUE"
        )
        .withColumn("in_tree", expr("array_contains(tree_ids, product_id) IS TRUE"))
        .groupBy("doc_id", "feed_id", "fetched_at", "product_id", "in_tree")
        .agg(count("*").alias("mentions"))
    )


def recover_product_names(archive: DataFrame) -> DataFrame:
    """Look up a name for each product returned by :func:`find_unnamed_products`.

    The name comes from the same feed's latest strictly earlier bulletin that names the product.
    """
    product_key = ["feed_id", "product_id"]
    unnamed = materialize(find_unnamed_products(archive))
    names = (
        build_product_table(archive)
        .filter("product_name IS NOT NULL")
        .groupBy(
            *product_key,
            col("fetched_at").alias("named_at"),
            col("doc_id").alias("source_doc_id"),
        )
        .agg(F.min("product_name").alias("recovered_name"))
        .transform(having_keys_of, unnamed, product_key)
    )
    recovered = as_of_join(
        unnamed,
        names,
        product_key,
        "fetched_at",
        ["named_at", "source_doc_id"],
        strict=True,
    )
    return recovered.select(
        "doc_id", "product_id", "in_tree", "mentions", "source_doc_id", "recovered_name"
    )


def unknown_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unnamed product IDs in archived bulletins and recover their names from earlier bulletins."""
    return recover_product_names(
        load_archive(spark, data_dir, _MENTION_FIELDS, tree=True)
    )


def check_scores(bulletins: DataFrame) -> DataFrame:
    """Recompute each score set's base score from its CVSS vector and compare it with the published score."""
    score_sets = entries(bulletins).selectExpr(
        "doc_id", "entry_index", f"posexplode({SCORES}) AS (set_index, score)"
    )
    verdict_expr = f"""
        CASE
            WHEN computed_score IS NULL THEN 'bad_vector'
            WHEN score.BaseScore IS NULL THEN 'no_score'
            WHEN abs(score.BaseScore - computed_score) <= {SCORE_TOLERANCE} THEN 'agrees'
            ELSE 'differs'
        END AS verdict
    """
    return with_column_evaluated_once(
        score_sets, "computed_score", vector_score(col("score.Vector"))
    ).selectExpr(
        "doc_id",
        "entry_index",
        "set_index",
        "score.BaseScore AS base_score",
        "computed_score",
        verdict_expr,
    )


def score_vector_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute every archived base score from its CVSS vector and flag mismatches with the published score."""
    return check_scores(
        load_archive(spark, data_dir, field_paths(SCORES, "BaseScore", "Vector"))
    )


def compare_severities(bulletins: DataFrame) -> DataFrame:
    """Count findings per feed by stated severity and the severity derived from the same product's highest score."""
    stated_severity = when(
        expr(record_predicate(THREATS, THREAT_SEVERITY)), normalized("description")
    )
    return (
        explode_product_listings(bulletins, _SEVERITY_FIELDS)
        .groupBy("feed_id", "doc_id", "cve", "product_id")
        .agg(
            collect_set(stated_severity).alias("stated"),
            severity(F.max("base_score")).alias("scored_severity"),
        )
        .selectExpr("feed_id", "explode(stated) AS stated_severity", "scored_severity")
        .groupBy("feed_id", "stated_severity", "scored_severity")
        .agg(count("*").alias("findings"))
    )


def severity_label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feed's severity labels with its own scores to assess how reliable the labels are."""
    return compare_severities(load_latest_copies(spark, data_dir, _SEVERITY_FIELDS))
