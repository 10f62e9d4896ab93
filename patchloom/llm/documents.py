"""Shared conventions for the documents table, and helpers that operators use to add result columns to it."""

import pickle
from collections.abc import Callable, Sequence

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    unhex,
)

from patchloom.sources.files import escape_glob


def load_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the Parquet file or directory ``<table>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{escape_glob(data_dir)}/{table}.parquet")


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by the replacement character."""
    return make_valid_utf8(coalesce("text", lit("")))


def _digest(value: Column) -> Column:
    return unhex(substring(sha2(value, 256), 1, 32))


def text_key() -> Column:
    """Return a 128-bit hash of the text, so identical texts share a key."""
    return _digest(sanitized_text())


def row_key() -> Column:
    """Return a non-null 128-bit hash of id and text. Neither duplicate texts nor duplicate ids alone create a hot key."""
    return _digest(
        concat(
            coalesce(col("doc_id").cast("string"), lit("")), lit(" "), sanitized_text()
        )
    )


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def alias_passthrough_columns(
    docs: DataFrame, excluded: Sequence[str]
) -> tuple[list[Column], list[Column]]:
    """Return collision-free aliases for the columns not in ``excluded``, and expressions that restore their names."""
    names = [name for name in docs.columns if name.lower() not in excluded]
    aliased = [_quoted_col(name).alias(f"_{index}") for index, name in enumerate(names)]
    return aliased, [col(f"_{index}").alias(name) for index, name in enumerate(names)]


def add_fields(docs: DataFrame, result: Column, fields: Sequence[str]) -> DataFrame:
    """Add the given ``fields`` of the ``result`` struct to ``docs`` as top-level columns."""
    aliased, restored = alias_passthrough_columns(docs, fields)
    return docs.select(*aliased, result.alias("result")).select(
        *restored, *(f"result.{name}" for name in fields)
    )


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a ``transform`` that may drop rows or modify ``text``, and return exactly the columns of ``docs``."""
    aliased, restored = alias_passthrough_columns(docs, ["doc_id", "text"])
    transformed = transform(docs.select("doc_id", "text", *aliased)).select(
        "doc_id", "text", *restored
    )
    return transformed.select(*map(_quoted_col, docs.columns))


def join_results(docs: DataFrame, join_key: Column, results: DataFrame) -> DataFrame:
    """Left-join ``results`` to ``docs`` on ``join_key``. ``results`` must be unique on its ``key`` column."""
    result_columns = [name for name in results.columns if name != "key"]
    aliased, restored = alias_passthrough_columns(docs, result_columns)
    return (
        docs.select(*aliased, join_key.alias("key"))
        .join(results, "key", "left")
        .select(*restored, *result_columns)
    )


class _PickleByValue:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def share(docs: DataFrame, model: object) -> Broadcast:
    """Broadcast a bounded-size ``model`` along with its class, which a plain broadcast would pickle only by reference."""
    return docs.sparkSession.sparkContext.broadcast(_PickleByValue(model))
