"""Product exposure to vulnerabilities, including records that the report drops."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_max,
    bool_or,
    broadcast,
    col,
    concat_ws,
    explode_outer,
    expr,
    isnull,
    split,
    transform,
)

from patchloom.functions.lists import (
    index_by_product,
    flatten_non_null,
    explode_candidates,
    join_distinct_values,
    length,
)
from patchloom.functions.text import lower_without_spaces, parse_yes_no_flag
from patchloom.functions.tree import families
from patchloom.plans.flat_tables import explode_cve_groups
from patchloom.plans.listings import (
    AFFECTED_FIELDS,
    IS_AFFECTED,
    FIX_LISTING_FIELDS,
    IS_FIX,
    field_paths,
    record_predicate,
    explode_product_listings,
    explode_product_records,
)
from patchloom.schema import (
    REMEDIATION_MITIGATION,
    REMEDIATION_WORKAROUND,
    REMEDIATIONS,
    STATUS_AFFECTED,
    STATUS_NOT_AFFECTED,
    STATUSES,
    THREAT_EXPLOIT_STATUS,
    THREAT_IMPACT,
    THREATS,
)
from patchloom.sources.tables import load_latest_copies, load_type_codes

_THREAT_FIELDS = field_paths(THREATS, "ProductID", "Type", "Description.Value")
_EXPOSURE_FIELDS = (*AFFECTED_FIELDS, *_THREAT_FIELDS, *FIX_LISTING_FIELDS)
_UNFIXED_FIELDS = (*AFFECTED_FIELDS, *field_paths(REMEDIATIONS, "ProductID", "Type"))
_STATUS_FIELDS = ("CVE", *field_paths(STATUSES, "ProductID", "Type"))


def build_exposure(bulletins: DataFrame) -> DataFrame:
    """Return one row per bulletin, CVE and affected product, with its family, name, max score, impacts and fixes."""

    def concat_descriptions(condition: str) -> Column:
        return join_distinct_values(expr(f"if({condition}, description, NULL)"))

    def tag_leaves_with_family(family: Column) -> Column:
        return transform(
            array_compact(family["Items"]),
            lambda leaf: leaf.withField("Name", family["Name"]),
        )

    is_impact = record_predicate(THREATS, THREAT_IMPACT)
    product_index = index_by_product(
        flatten_non_null(transform(families(), tag_leaves_with_family))
    )
    return (
        explode_product_listings(
            bulletins.withColumn("leaf", product_index), _EXPOSURE_FIELDS
        )
        .filter(f"{IS_AFFECTED} OR {is_impact} OR {IS_FIX}")
        .withColumn("leaf", explode_candidates("leaf", "product_id"))
        .filter("leaf IS NULL OR leaf.ProductID = product_id")
        .groupBy("doc_id", "feed_id", "doc_key", "cve", "product_id")
        .agg(
            expr(f"bool_or{IS_AFFECTED} AS affected"),
            F.min("leaf.Name").alias("family"),
            F.min("leaf.Value").alias("product_name"),
            F.max("base_score").alias("base_score"),
            concat_descriptions(is_impact).alias("impacts"),
            concat_descriptions(IS_FIX).alias("fixes"),
        )
        .filter("affected")
        .drop("doc_id", "affected")
    )


def product_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current exposure, including what the report omits: other families, shared scores and unfixed products."""
    return build_exposure(
        load_latest_copies(spark, data_dir, _EXPOSURE_FIELDS, tree=True)
    )


def count_unfixed_pairs(bulletins: DataFrame) -> DataFrame:
    """Return each feed's affected (CVE, product) pairs that have no fix in any month."""
    is_workaround = record_predicate(
        REMEDIATIONS, REMEDIATION_WORKAROUND, REMEDIATION_MITIGATION
    )
    # A workaround that lists no product applies to the whole CVE and is grouped under a null product_id.
    is_general_workaround = f"{is_workaround} AND array_max(product_ids) IS NULL"
    pairs = (
        explode_product_records(bulletins, _UNFIXED_FIELDS)
        .withColumn("product_id", explode_outer("product_ids"))
        .filter(
            f"cve IS NOT NULL AND (product_id IS NOT NULL OR {is_general_workaround})"
        )
        .groupBy("feed_id", "cve", "product_id")
        .agg(
            F.max("base_score").alias("base_score"),
            expr(f"count(DISTINCT if({IS_AFFECTED}, doc_key, NULL)) AS months"),
            expr(f"count_if{IS_FIX} > 0 AS fixed"),
            expr(f"count_if{is_workaround} > 0 AS has_workaround"),
        )
        .filter("product_id IS NULL OR months > 0 AND NOT fixed")
    )
    has_general_workaround = bool_or(isnull("product_id")).over(
        Window.partitionBy("feed_id", "cve")
    )
    flagged = pairs.withColumn(
        "has_workaround", col("has_workaround") | has_general_workaround
    )
    return flagged.filter("product_id IS NOT NULL").drop("fixed")


def unfixed_vulnerabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return affected products for which a feed has never published a fix. The monthly report omits these."""
    return count_unfixed_pairs(load_latest_copies(spark, data_dir, _UNFIXED_FIELDS))


def parse_exploit_flags(bulletins: DataFrame) -> DataFrame:
    """Per bulletin and CVE, what its general threats, like ``Disclosed:No;Exploited:Yes``, say. Yes outweighs no."""

    def is_general_threat(threat: Column) -> Column:
        return (threat["Type"] == THREAT_EXPLOIT_STATUS) & array_max(
            threat["ProductID"]
        ).isNull()

    def parse_flag(name: str) -> Column:
        return parse_yes_no_flag(
            name, lambda token: array_contains("pieces", token)
        ).alias(name)

    return (
        explode_cve_groups(bulletins)
        .filter("cve IS NOT NULL")
        .withColumn(
            "general",
            F.filter(flatten_non_null(f"members.{THREATS}"), is_general_threat),
        )
        .withColumn(
            "pieces",
            split(
                lower_without_spaces(concat_ws(";", "general.Description.Value")), ";"
            ),
        )
        .withColumn("general_threats", length("general"))
        .select(
            "feed_id",
            "doc_key",
            "cve",
            "general_threats",
            parse_flag("disclosed"),
            parse_flag("exploited"),
        )
    )


def exploit_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag current vulnerabilities as disclosed or exploited, using the general threats that the report drops."""
    return parse_exploit_flags(load_latest_copies(spark, data_dir, ("CVE", THREATS)))


def collect_product_statuses(bulletins: DataFrame, type_codes: DataFrame) -> DataFrame:
    """Collect the status labels per bulletin, CVE and product, and flag contradictory statuses."""
    labels = type_codes.filter(col("list_name") == STATUSES).selectExpr(
        "code AS type", "label"
    )
    is_contradictory = f"count_if(type = {STATUS_AFFECTED}) > 0 AND count_if(type = {STATUS_NOT_AFFECTED}) > 0"
    # Safe to broadcast: the type codes are a fixed lookup table that does not grow with the archive.
    return (
        explode_product_listings(bulletins, _STATUS_FIELDS)
        .join(broadcast(labels), "type", "left")
        .groupBy("doc_id", "cve", "product_id")
        .agg(
            join_distinct_values(expr("coalesce(label, 'unknown')")).alias(
                "status_labels"
            ),
            expr(is_contradictory).alias("contradictory"),
        )
    )


def product_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's status labels for each current vulnerability, and flag contradictions."""
    return collect_product_statuses(
        load_latest_copies(spark, data_dir, _STATUS_FIELDS),
        load_type_codes(spark, data_dir),
    )
