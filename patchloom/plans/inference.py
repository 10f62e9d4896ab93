"""Decode bulletins using a schema inferred from the response bodies."""

import re
from collections.abc import Iterable, Iterator
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    from_json,
    inline,
    parse_json,
    schema_of_variant_agg,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from patchloom.plans.report import PRODUCTS, WORKING_COLUMNS
from patchloom.schema import PRODUCT_LISTS, REVISIONS, SECTIONS, document_schema

# Fields that the report requires, even if no response body contains them.
REQUIRED_SCHEMA = document_schema(
    ("CVE", f"{REVISIONS}.Number", *(f"{name}.ProductID" for name in PRODUCT_LISTS))
)

_BIGINT_DIGITS = 18
_FieldPath = tuple[str, ...]
_PRODUCT_LEAF_PATH = ("ProductTree", "Branch", "Items", "Items")


def _resolve_type(
    inferred_type: DataType, required_type: DataType | None = None
) -> DataType | None:
    """Return the type to read a field as, or ``None`` for an always-empty object, which yields no column.

    Fields that are always null or have mixed types are read as strings.
    """
    if required_type is not None and type(inferred_type) is not type(required_type):
        return required_type
    if isinstance(inferred_type, ArrayType):
        element_type = _resolve_type(
            inferred_type.elementType,
            required_type.elementType if required_type else None,
        )
        return ArrayType(element_type or StringType())
    if isinstance(inferred_type, StructType):
        required_fields = {field.name: field.dataType for field in required_type or ()}
        field_types = required_fields | {
            field.name: _resolve_type(field.dataType, required_fields.get(field.name))
            for field in inferred_type
        }
        return (
            StructType(
                [
                    StructField(name, data_type)
                    for name, data_type in field_types.items()
                    if data_type
                ]
            )
            or None
        )
    # Keep the decimal type only for integers with too many digits for a bigint.
    if isinstance(inferred_type, DecimalType) and (
        inferred_type.scale > 0 or inferred_type.precision <= _BIGINT_DIGITS
    ):
        return DoubleType()
    return (
        StringType()
        if isinstance(inferred_type, NullType | VariantType)
        else inferred_type
    )


def infer_document_schema(responses: DataFrame) -> StructType:
    """Infer the schema of both sections from all accepted ``body`` values, using a distributed aggregation."""
    variant_schema = responses.agg(schema_of_variant_agg(parse_json("body"))).first()[0]
    # The aggregate returns OBJECT where DDL expects STRUCT. Leave quoted field names unchanged.
    ddl = re.sub(
        r"(`[^`]*`)|\bOBJECT<", lambda match: match[1] or "STRUCT<", variant_schema
    )
    resolved_schema = _resolve_type(DataType.fromDDL(ddl), REQUIRED_SCHEMA)
    return StructType([resolved_schema[name] for name in REQUIRED_SCHEMA.names])


def _iter_field_paths(
    data_type: DataType, parent_path: _FieldPath = ()
) -> Iterator[_FieldPath]:
    while isinstance(data_type, ArrayType):
        data_type = data_type.elementType
    for field in data_type if isinstance(data_type, StructType) else ():
        yield (*parent_path, field.name)
        yield from _iter_field_paths(field.dataType, (*parent_path, field.name))


def _flattened_column_name(path: _FieldPath) -> str:
    """Return the report column name for a document field, lowercased because Spark compares names case-insensitively."""
    if path[: len(_PRODUCT_LEAF_PATH)] == _PRODUCT_LEAF_PATH:
        path = (PRODUCTS, *path[len(_PRODUCT_LEAF_PATH) :])
    return "_".join(path[1:] if path[0] == "Vulnerability" else path).lower()


def disambiguate_field_names(
    schema: StructType, reserved_names: Iterable[str]
) -> StructType:
    """Rename fields so that they remain unique when flattened and compared case-insensitively.

    Declared fields keep their names. An undeclared field that collides gets the suffix ``_2``, ``_3`` and so on.
    """
    declared_paths = set(_iter_field_paths(document_schema()))
    used_names = {_flattened_column_name(path) for path in declared_paths} | {
        name.lower() for name in (*reserved_names, *WORKING_COLUMNS)
    }

    def allocate_unique_name(parent_path: _FieldPath, name: str) -> str:
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        name = next(
            candidate
            for candidate in candidates
            if _flattened_column_name((*parent_path, candidate)) not in used_names
        )
        used_names.add(_flattened_column_name((*parent_path, name)))
        return name

    def rename_fields(data_type: DataType, parent_path: _FieldPath) -> DataType:
        if isinstance(data_type, ArrayType):
            return ArrayType(rename_fields(data_type.elementType, parent_path))
        if not isinstance(data_type, StructType):
            return data_type
        field_names = [
            (
                name
                if (*parent_path, name) in declared_paths
                else allocate_unique_name(parent_path, name)
            )
            for name in data_type.names
        ]
        field_types = [
            rename_fields(field.dataType, (*parent_path, name))
            for name, field in zip(field_names, data_type)
        ]
        return StructType(list(map(StructField, field_names, field_types)))

    return rename_fields(schema, ())


def decode_with_inferred_schema(responses: DataFrame) -> DataFrame:
    """Parse the accepted ``body`` values into the two section columns, keeping every field found in any body.

    ``responses`` is scanned twice: once to infer the schema and once to parse.
    """
    schema = infer_document_schema(responses)
    decoded = from_json("body", schema).cast(
        disambiguate_field_names(schema, responses.drop("body").columns)
    )
    return responses.select("*", inline(array(decoded)).alias(*SECTIONS)).drop("body")
