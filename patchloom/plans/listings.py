"""Base relations shared by many analyses, mapping each CVE's records to the products they list.

Each takes the dotted paths of the entry fields to use. Pass the same fields to the loader to prune the scan.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, struct, transform

from patchloom.functions.tree import families
from patchloom.plans.flat_tables import (
    explode_child_records,
    get_document_columns,
    entries,
)
from patchloom.schema import (
    PRODUCT_LISTS,
    REMEDIATION_FIX,
    REMEDIATIONS,
    SCORES,
    STATUS_AFFECTED,
    STATUSES,
)

# Maps each supported record field to its output column name and type.
_RECORD_COLUMNS = {
    "ProductID": ("product_ids", "array<string>"),
    "Type": ("type", "bigint"),
    "BaseScore": ("base_score", "double"),
    "Description.Value": ("description", "string"),
}


def field_paths(list_name: str, *field_names: str) -> tuple[str, ...]:
    """Return the dotted paths of the given fields of a child list."""
    return tuple(f"{list_name}.{name}" for name in field_names)


def record_predicate(list_name: str, *type_codes: int) -> str:
    """Build a SQL predicate matching rows from the given list, restricted to ``type_codes`` if any are given."""
    condition = f"list_name = '{list_name}'"
    return (
        f"({condition} AND type IN ({', '.join(map(str, type_codes))}))"
        if type_codes
        else f"({condition})"
    )


# A CVE affects the products listed in its score sets or in its statuses of type "affected".
AFFECTED_FIELDS = (
    "CVE",
    *field_paths(SCORES, "ProductID", "BaseScore"),
    *field_paths(STATUSES, "ProductID", "Type"),
)
IS_AFFECTED = (
    f"({record_predicate(SCORES)} OR {record_predicate(STATUSES, STATUS_AFFECTED)})"
)

FIX_FIELDS = field_paths(REMEDIATIONS, "Type", "Description.Value")
FIX_LISTING_FIELDS = (*FIX_FIELDS, *field_paths(REMEDIATIONS, "ProductID"))
IS_FIX = record_predicate(REMEDIATIONS, REMEDIATION_FIX)


def explode_product_records(
    bulletins: DataFrame, fields: Collection[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Explode the records of several child lists into a common schema, in a single scan.

    The output has the document columns, the entry's ``cve`` and ``carry`` fields, ``list_name``, and whichever of
    ``product_ids``, ``type``, ``base_score`` and ``description`` are requested in ``fields`` for at least one list.
    """
    list_names = [name for name in PRODUCT_LISTS if f"{name}.ProductID" in fields]
    column_specs = {
        path: spec
        for path, spec in _RECORD_COLUMNS.items()
        if any(f"{name}.{path}" in fields for name in list_names)
    }
    fields_ddl = ", ".join(
        f"{column}: {data_type}" for column, data_type in column_specs.values()
    )

    def build_stack_args(list_name: str) -> str:
        # arrays_zip pads an empty array with nulls and, unlike a higher-order function, supports codegen.
        array_exprs = (
            f"{list_name}.{path}" if f"{list_name}.{path}" in fields else "array()"
            for path in column_specs
        )
        return f"'{list_name}', CAST(arrays_zip({', '.join(array_exprs)}) AS array<struct<{fields_ddl}>>)"

    passthrough_cols = [*get_document_columns(bulletins), *carry]
    stack_expr = f"stack({len(list_names)}, {', '.join(map(build_stack_args, list_names))}) AS (list_name, records)"
    stacked_df = entries(bulletins).selectExpr(
        *passthrough_cols, "CVE AS cve", stack_expr
    )
    return stacked_df.selectExpr(
        *passthrough_cols, "cve", "list_name", "inline(records)"
    )


def explode_product_listings(
    bulletins: DataFrame, fields: Collection[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Expand :func:`explode_product_records` to one row per listed ``product_id``, dropping null CVEs and ids."""
    listings_df = explode_product_records(bulletins, fields, carry).withColumn(
        "product_id", explode("product_ids")
    )
    return listings_df.drop("product_ids").filter(
        "cve IS NOT NULL AND product_id IS NOT NULL"
    )


def get_affected_products(bulletins: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return one row per listing of a ``product_id`` as affected by a ``cve``, with its ``base_score`` if present."""
    return (
        explode_product_listings(bulletins, AFFECTED_FIELDS, carry)
        .filter(IS_AFFECTED)
        .drop("list_name", "type")
    )


def get_affected_families(bulletins: DataFrame) -> DataFrame:
    """Join :func:`get_affected_products` to each named ``family`` that contains the product in the same bulletin."""
    named_families = F.filter(families(), lambda family: family["Name"].isNotNull())
    catalog = transform(
        named_families,
        lambda family: struct(
            family["Name"].alias("family"), family["Items"]["ProductID"].alias("ids")
        ),
    )
    affected_df = get_affected_products(
        bulletins.withColumn("catalog", catalog)
    ).selectExpr("*", "inline_outer(catalog)")
    return affected_df.filter("array_contains(ids, product_id)").drop("catalog", "ids")


def get_fix_records(bulletins: DataFrame) -> DataFrame:
    """Return flattened remediations of type "fix", with their entry's ``cve`` and their description as ``fix_id``."""
    fixes_df = explode_child_records(bulletins, REMEDIATIONS).filter(
        f"Type = {REMEDIATION_FIX}"
    )
    return fixes_df.withColumnsRenamed({"CVE": "cve", "Description_Value": "fix_id"})
