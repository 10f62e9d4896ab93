"""Operators for flattening nested data. They are schema-driven, so unknown fields pass through."""

from collections import Counter
from collections.abc import Collection, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode
from pyspark.sql.types import DataType, StructType


def quoted(*path: str) -> str:
    """Quote a column or field path for Spark SQL, handling names that contain dots or backticks."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in path)


def _iter_leaf_paths(
    schema: StructType, parent_path: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], DataType]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_paths(field.dataType, (*parent_path, field.name))
        else:
            yield (*parent_path, field.name), field.dataType


def get_flattened_fields(
    schema: StructType, separator: str = "_"
) -> dict[str, tuple[tuple[str, ...], DataType]]:
    """Map the flattened ``parent_child`` name of every non-struct field to its path and data type.

    Raises ``ValueError`` if flattened names collide. The check is case-insensitive, like Spark's column resolution.
    """
    fields = [
        (separator.join(path), (path, data_type))
        for path, data_type in _iter_leaf_paths(schema)
    ]
    name_counts = Counter(name.lower() for name, _ in fields)
    if duplicates := sorted(
        {name for name, _ in fields if name_counts[name.lower()] > 1}
    ):
        raise ValueError(
            f"flattening gives several columns the same name: {', '.join(duplicates)}"
        )
    return dict(fields)


def flatten_structs(df: DataFrame, separator: str = "_") -> DataFrame:
    """Flatten structs of any depth into ``parent_child`` columns. Arrays are left intact."""
    fields = get_flattened_fields(df.schema, separator)
    return df.selectExpr(
        *(f"{quoted(*path)} AS {quoted(name)}" for name, (path, _) in fields.items())
    )


def prefix_columns(
    df: DataFrame, prefix: str, spare: Collection[str] = ()
) -> DataFrame:
    """Add ``prefix`` to every column name except those listed in ``spare``."""
    return df.toDF(*(name if name in spare else prefix + name for name in df.columns))


def drop_columns(df: DataFrame, *names: str, strict: bool = False) -> DataFrame:
    """Drop columns. Missing columns are ignored, or raise ``KeyError`` if ``strict`` is set."""
    if strict and (missing := [name for name in names if name not in df.columns]):
        raise KeyError(f"no such columns: {', '.join(missing)}")
    return df.drop(*names)


def unnest(df: DataFrame, array_col: str, keep_cols: Sequence[str]) -> DataFrame:
    """Explode ``array_col`` into one flattened row per element, with ``keep_cols`` as the leading columns.

    A null or empty array produces no rows, and a null element produces a row of nulls.
    """
    quoted_cols = [quoted(name) for name in keep_cols]
    return flatten_structs(df.selectExpr(*quoted_cols, f"inline({quoted(array_col)})"))


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated exactly once per row.

    With ``withColumn``, the optimizer inlines the expression into every filter that references the column. It
    cannot inline the output of a generator.
    """
    return df.select("*", explode(array(expr)).alias(name))
