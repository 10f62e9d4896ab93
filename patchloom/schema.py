"""Schemas for bulletins and the tables that store them."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The six child lists of a vulnerability entry.
REVISIONS = "RevisionHistory"
NOTES = "Notes"
STATUSES = "ProductStatuses"
SCORES = "CVSSScoreSets"
THREATS = "Threats"
REMEDIATIONS = "Remediations"

# The child lists whose records reference products.
PRODUCT_LISTS = (STATUSES, SCORES, THREATS, REMEDIATIONS)

# The ``Type`` codes used by the jobs.
STATUS_AFFECTED = 3
STATUS_NOT_AFFECTED = 4
THREAT_IMPACT = 0
THREAT_EXPLOIT_STATUS = 1
THREAT_SEVERITY = 3
REMEDIATION_WORKAROUND = 0
REMEDIATION_MITIGATION = 1
REMEDIATION_FIX = 2

DEFAULT_FAMILY = "Windows"

# The two columns that hold a decoded document, and the key shared by all copies of a bulletin.
SECTIONS = ("producttree", "vulnerability")
FEED_MONTH_KEY = ("feed_id", "doc_key")


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _struct_array(**fields: DataType) -> ArrayType:
    return ArrayType(_struct(**fields))


_STRING = StringType()
_LONG = LongType()
_TIMESTAMP = TimestampType()
_VALUE_STRUCT = _struct(Value=_STRING)
_ID_ARRAY = ArrayType(_STRING)

PRODUCT_TREE_SCHEMA = _struct(
    Branch=_struct_array(
        Items=_struct_array(
            Name=_STRING, Items=_struct_array(ProductID=_STRING, Value=_STRING)
        )
    ),
)

ENTRY_SCHEMA = _struct(
    CVE=_STRING,
    Title=_VALUE_STRUCT,
    CWE=_struct(ID=_STRING, Value=_STRING),
    Acknowledgments=_struct_array(Name=_STRING),
    RevisionHistory=_struct_array(
        Number=_STRING, Date=_STRING, Description=_VALUE_STRUCT
    ),
    Notes=_struct_array(Title=_STRING, Type=_LONG, Value=_STRING),
    ProductStatuses=_struct_array(ProductID=_ID_ARRAY, Type=_LONG),
    CVSSScoreSets=_struct_array(
        ProductID=_ID_ARRAY,
        BaseScore=DoubleType(),
        TemporalScore=DoubleType(),
        Vector=_STRING,
    ),
    Threats=_struct_array(ProductID=_ID_ARRAY, Type=_LONG, Description=_VALUE_STRUCT),
    Remediations=_struct_array(
        ProductID=_ID_ARRAY,
        Type=_LONG,
        Description=_VALUE_STRUCT,
        Date=_STRING,
        URL=_STRING,
        Supercedence=_STRING,
        FixedBuild=_STRING,
        RestartRequired=_VALUE_STRUCT,
        AffectedFiles=_struct_array(FileName=_STRING),
    ),
)
ALL_ENTRY_FIELDS = tuple(ENTRY_SCHEMA.names)

RESPONSES_SCHEMA = _struct(
    fetch_id=_LONG,
    feed_id=_LONG,
    doc_key=_STRING,
    fetched_at=_TIMESTAMP,
    http_status=IntegerType(),
    body=_STRING,
)
REQUESTS = _struct(request_id=_LONG, feed_id=_LONG, as_of=_TIMESTAMP, family=_STRING)
TYPE_CODES_SCHEMA = _struct(list_name=_STRING, code=_LONG, label=_STRING)


def prune_schema(data_type: DataType, paths: Iterable[str]) -> DataType:
    """Prune a nested type to the given dotted ``paths``, recursing into array elements.

    Spark's schema pruning does not apply to arrays nested in arrays, so readers specify the fields they need.
    """
    if isinstance(data_type, ArrayType):
        return ArrayType(prune_schema(data_type.elementType, paths))
    subpaths_by_field: dict[str, list[str]] = {}
    for path in paths:
        name, _, subpath = path.partition(".")
        if not isinstance(data_type, StructType) or name not in data_type.names:
            raise KeyError(f"no field {name!r} in {data_type.simpleString()}")
        subpaths_by_field.setdefault(name, []).append(subpath)
    return _struct(
        **{
            field.name: (
                field.dataType
                if "" in subpaths_by_field[field.name]
                else prune_schema(field.dataType, subpaths_by_field[field.name])
            )
            for field in data_type
            if field.name in subpaths_by_field
        }
    )


def document_schema(fields: Iterable[str] = ALL_ENTRY_FIELDS) -> StructType:
    """Return the schema of the JSON document served by publishers, pruned to the given entry fields."""
    return _struct(
        ProductTree=PRODUCT_TREE_SCHEMA,
        Vulnerability=ArrayType(prune_schema(ENTRY_SCHEMA, fields)),
    )


def archive_schema(
    fields: Iterable[str] = ALL_ENTRY_FIELDS, tree: bool = True
) -> StructType:
    """Return the archived bulletin schema, omitting entries if ``fields`` is empty and products if ``tree`` is false."""
    schema = _struct(
        doc_id=_LONG, feed_id=_LONG, doc_key=_STRING, fetched_at=_TIMESTAMP
    )
    if tree:
        schema.add("producttree", PRODUCT_TREE_SCHEMA)
    if entry_schema := prune_schema(ENTRY_SCHEMA, fields):
        schema.add("vulnerability", ArrayType(entry_schema))
    return schema


def update_schema(fields: Iterable[str] = ALL_ENTRY_FIELDS) -> StructType:
    """Return the schema of a message that replaces or withdraws one entry, pruned to the given entry fields."""
    schema = _struct(
        update_id=_LONG,
        feed_id=_LONG,
        doc_key=_STRING,
        cve=_STRING,
        change_type=_STRING,
        published_at=_TIMESTAMP,
        received_at=_TIMESTAMP,
    )
    if entry_schema := prune_schema(ENTRY_SCHEMA, fields):
        schema.add("entry", entry_schema)
    return schema
