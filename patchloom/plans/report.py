"""Build the report of vulnerabilities affecting a product family, with their scores, threats and fixes.

Every join is scoped to one bulletin, and each bulletin is a single row, so all joins are lateral: a CVE's row
holds its child lists, and each join explodes one of them. Lists joined on product are stored as hash tables, so
a join explodes only one bucket. Whole-stage codegen fuses the joins into a single loop. The plan has one scan
and no shuffle, so no feed, month, CVE or product can become a hot key.

Columns are derived from the bulletins' schema. Only the CVE, product id and product name fields are hard-coded.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_repeat,
    arrays_zip,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    flatten,
    inline,
    isnull,
    least,
    lit,
    size,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from patchloom.functions.lists import (
    at_least_one,
    lookup_bucket,
    index_by_product,
    flatten_non_null,
    explode_candidates,
    build_hash_table,
)
from patchloom.functions.tree import get_product_leaves
from patchloom.operators.nested import (
    flatten_structs,
    quoted,
    with_column_evaluated_once,
)
from patchloom.plans.flat_tables import (
    CHILD_LISTS,
    HEADLINE_FIELDS,
    PRODUCT_ID_ENCODERS,
    REMEDIATION_FIELDS,
    EntryWindow,
    get_document_columns,
    group_entries_by_cve,
    flatten_record,
    expand_per_product,
    get_record_schema,
    slice_entries,
)
from patchloom.schema import (
    DEFAULT_FAMILY,
    REMEDIATIONS,
    REVISIONS,
    SCORES,
    STATUSES,
    THREATS,
)

MATCH_RULES = ("cve", "product")
PRODUCTS = "ProductTree"

# The child lists that the report joins, in output column order, and the entry fields that it reads.
JOINED_LISTS = (SCORES, REVISIONS, STATUSES, THREATS, REMEDIATIONS)
REPORT_FIELDS = (
    *HEADLINE_FIELDS,
    SCORES,
    REVISIONS,
    STATUSES,
    THREATS,
    *REMEDIATION_FIELDS,
)

# Names reserved for intermediate columns; entry fields must not use them.
WORKING_COLUMNS = (PRODUCTS, "_entries", "_reached")


@dataclass(frozen=True)
class ReportSettings:
    """Options that control the contents of a report.

    Attributes:
        family: The product family, matched exactly. Pass a column to use a different family per document.
        window: Use only the entries at positions ``start <= position < stop`` of each bulletin.
        match: With ``"cve"``, a score is joined to the threats and remediations of its own CVE. With ``"product"``,
            it is joined to those of every CVE in the bulletin, which mixes vulnerabilities and grows cubically.
        dedupe: Deduplicate identical remediations for the same CVE and product.
    """

    family: str | Column = DEFAULT_FAMILY
    window: EntryWindow | None = None
    match: str = "cve"
    dedupe: bool = True

    def __post_init__(self) -> None:
        if self.match not in MATCH_RULES:
            raise ValueError(f"match must be one of {MATCH_RULES}, got {self.match!r}")


STANDARD_RULES = ReportSettings()
LEGACY_RULES = ReportSettings(window=(1, 3), match="product", dedupe=False)


def _keyed_threats(threats: Column, schema: StructType) -> Column:
    return transform(
        threats,
        lambda threat: flatten_record(
            threat, schema, PRODUCT_ID_ENCODERS[THREATS](threat["ProductID"])
        ),
    )


def _merge_cve_entries(cve_entries: Column, schema: StructType, dedupe: bool) -> Column:
    """Merge one CVE's entries into a single struct of their entry-level fields and concatenated child lists."""
    entry_fields = [
        name for name in schema.names if name not in ("Acknowledgments", *CHILD_LISTS)
    ]
    merged_cols = [
        arrays_zip(*(cve_entries[name].alias(name) for name in entry_fields)).alias(
            "_entries"
        )
    ]
    for name in (name for name in JOINED_LISTS if name in schema.names):
        records = flatten_non_null(cve_entries[name])
        if name == THREATS:
            records = index_by_product(
                _keyed_threats(records, schema[name].dataType.elementType)
            )
        elif name == REMEDIATIONS:
            records = index_by_product(
                expand_per_product(records, schema[name].dataType.elementType)
            )
            # array_distinct compares structs pairwise, so deduplicate per bucket to limit the quadratic cost.
            records = (
                transform(records, lambda bucket: array_distinct(bucket))
                if dedupe
                else records
            )
        merged_cols.append(records.alias(name))
    return struct(*merged_cols)


def build_cve_groups(
    bulletins: DataFrame,
    settings: ReportSettings = STANDARD_RULES,
    unpaired: bool = False,
) -> DataFrame:
    """Return one row per bulletin and CVE, holding its entries and every list that they can be joined with.

    With ``unpaired``, the rows are prepared so that :func:`join_remediations` keeps remediations that match no
    entry, which makes it a right join without a second scan.
    """
    document_cols = get_document_columns(bulletins)
    product_cols = [PRODUCTS] if "producttree" in bulletins.columns else []
    if product_cols:
        bulletins = bulletins.withColumn(
            PRODUCTS, index_by_product(get_product_leaves(settings.family))
        )
    bulletins = slice_entries(bulletins, settings.window)
    entry_schema = get_record_schema(bulletins)
    groups = transform(
        group_entries_by_cve(),
        lambda cve_entries: _merge_cve_entries(
            cve_entries, entry_schema, settings.dedupe
        ),
    )
    if settings.match == "cve":
        rows = bulletins.select(*document_cols, inline(groups), *product_cols)
        return (
            _add_placeholder_entry(rows, f"array(struct(_entries, {SCORES}))", "true")
            if unpaired
            else rows
        )

    rows = with_column_evaluated_once(bulletins, "groups", groups).selectExpr(
        "*", "posexplode(groups) AS (place, own)"
    )
    rows = rows.select(*document_cols, "own.*", *product_cols, "groups", "place")
    shared_lists = [
        name for name in (THREATS, REMEDIATIONS) if name in entry_schema.names
    ]
    rows = rows.withColumns(
        {
            name: index_by_product(flatten(flatten(f"groups.{name}")))
            for name in shared_lists
        }
    )
    return (
        _add_placeholder_entry(rows, "groups", "place = 0") if unpaired else rows
    ).drop("groups", "place")


def _add_placeholder_entry(
    groups: DataFrame, peers_expr: str, is_first_peer_expr: str
) -> DataFrame:
    """Record the join keys that the rows will look up, and add a null placeholder entry for unmatched remediations.

    ``peers_expr`` selects the CVE groups that share the remediations. Entries with a null CVE never match, so they
    are dropped here, leaving the placeholder as the only entry with a null CVE.
    """
    peers_with_cve = expr(
        f"filter({peers_expr}, peer -> peer._entries[0].CVE IS NOT NULL)"
    )
    scores = flatten(transform(peers_with_cve[SCORES], at_least_one))
    score_keys = transform(
        scores, lambda score: PRODUCT_ID_ENCODERS[SCORES](score["ProductID"])
    )
    # A row joins on its threat's key, or on the null id if it has no threat.
    threat_keys = flatten(THREATS)["ProductID"]
    null_key_if_no_threat = array_repeat(
        lit(None), least(lit(1), size(array_except(score_keys, threat_keys)))
    )
    join_keys = build_hash_table(
        concat(array_intersect(score_keys, threat_keys), null_key_if_no_threat)
    )
    entries_expr = f"concat(if(_entries[0].CVE IS NULL, array(), _entries), if({is_first_peer_expr}, array(NULL), array()))"
    return groups.withColumns({"_reached": join_keys, "_entries": expr(entries_expr)})


def _flatten_exploded_record(rows: DataFrame, original_df: DataFrame) -> DataFrame:
    """Flatten the newly exploded record and serialize its nested arrays as JSON strings."""
    flat_df = flatten_structs(rows)
    original_cols = set(original_df.columns)
    array_cols = [
        field.name
        for field in flat_df.schema
        if isinstance(field.dataType, ArrayType) and field.name not in original_cols
    ]
    return (
        flat_df.withColumns({name: to_json(quoted(name)) for name in array_cols})
        if array_cols
        else flat_df
    )


def entry_rows(groups: DataFrame) -> DataFrame:
    """Return one row per entry as the left side of the joins. Entries with the same CVE share its child lists."""
    columns = [
        "inline(_entries)" if name == "_entries" else quoted(name)
        for name in groups.columns
    ]
    return _flatten_exploded_record(groups.selectExpr(*columns), groups)


def _join_on_cve(rows: DataFrame, list_name: str) -> DataFrame:
    """Left join a child list by exploding it, as all its records belong to the row's CVE. A null CVE matches nothing."""
    return rows.withColumn(
        list_name, expr(f"explode_outer(if(CVE IS NULL, NULL, {list_name}))")
    )


def join_scores(rows: DataFrame) -> DataFrame:
    """Left join score sets on CVE."""
    join_key = PRODUCT_ID_ENCODERS[SCORES](col(f"{SCORES}.ProductID"))
    return _flatten_exploded_record(
        _join_on_cve(rows, SCORES).withColumn(
            SCORES, col(SCORES).withField("ProductID", join_key)
        ),
        rows,
    )


def join_revisions(rows: DataFrame) -> DataFrame:
    """Left join revisions on CVE."""
    return _flatten_exploded_record(_join_on_cve(rows, REVISIONS), rows)


def join_statuses(rows: DataFrame) -> DataFrame:
    """Left join statuses on CVE, regardless of which products they list."""
    return _flatten_exploded_record(_join_on_cve(rows, STATUSES), rows)


def join_threats(rows: DataFrame) -> DataFrame:
    """Left join threats on the score's product key."""
    joined_df = _flatten_exploded_record(
        rows.withColumn(
            THREATS, explode_candidates(THREATS, "CVSSScoreSets_ProductID")
        ),
        rows,
    )
    return joined_df.filter(
        "Threats_ProductID IS NULL OR Threats_ProductID = CVSSScoreSets_ProductID"
    )


def join_remediations(rows: DataFrame) -> DataFrame:
    """Join remediations on the threat's product key. Rows without a threat match remediations that list no product.

    Rows without a matching remediation are dropped.
    """
    candidates = lookup_bucket(REMEDIATIONS, "Threats_ProductID")
    condition = expr("CVE IS NOT NULL AND Remediations_ProductID <=> Threats_ProductID")
    if "_reached" in rows.columns:
        candidates = when(isnull("CVE"), flatten(REMEDIATIONS)).otherwise(candidates)
        matched_keys = array_intersect(
            lookup_bucket("_reached", "Remediations_ProductID"),
            array("Remediations_ProductID"),
        )
        condition |= isnull("CVE") & (size(matched_keys) == 0)
    return (
        _flatten_exploded_record(
            rows.withColumn(REMEDIATIONS, explode(candidates)), rows
        )
        .filter(condition)
        .drop("_reached")
    )


def join_product_names(rows: DataFrame) -> DataFrame:
    """Inner join the family's product leaves on the score's product key, dropping rows outside the family."""
    joined_df = _flatten_exploded_record(
        rows.withColumn(
            PRODUCTS, explode_outer(lookup_bucket(PRODUCTS, "CVSSScoreSets_ProductID"))
        ),
        rows,
    )
    return joined_df.filter("ProductTree_ProductID = CVSSScoreSets_ProductID").drop(
        "ProductTree_ProductID"
    )


def drop_unnamed_products(rows: DataFrame) -> DataFrame:
    """Drop rows with a null product name."""
    return rows.filter("ProductTree_Value IS NOT NULL")


def build_wide_table(
    bulletins: DataFrame, settings: ReportSettings = STANDARD_RULES
) -> DataFrame:
    """Join entries with their scores, revisions, statuses, threats and remediations, across all families.

    Every remediation is kept. For those that match no entry, only the remediation and document columns are populated.
    """
    return (
        build_cve_groups(bulletins.drop("producttree"), settings, unpaired=True)
        .transform(entry_rows)
        .transform(join_scores)
        .transform(join_threats)
        .transform(join_remediations)
        .transform(join_statuses)
        .transform(join_revisions)
    )


def build_report(
    bulletins: DataFrame, settings: ReportSettings = STANDARD_RULES
) -> DataFrame:
    """Return the :func:`build_wide_table` rows whose score is for a single named product of the family, with its name.

    Selective joins run first, and joins that only fan out run last.
    """
    return (
        build_cve_groups(bulletins, settings)
        .transform(entry_rows)
        .transform(join_scores)
        .transform(join_product_names)
        .transform(drop_unnamed_products)
        .transform(join_threats)
        .transform(join_remediations)
        .transform(join_statuses)
        .transform(join_revisions)
    )
