"""Profiling of raw response bodies, including fields that no schema declares.

Built-in expressions can only reach a nesting depth that is fixed at planning time. These two jobs must traverse
JSON of arbitrary depth, so each walks the bodies in a small Python Arrow UDF and leaves the rest to Spark.
"""

import json
from collections.abc import Callable, Iterable, Iterator

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, count_distinct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from patchloom.operators.nested import with_column_evaluated_once
from patchloom.sources.responses import accepted
from patchloom.sources.tables import load_responses

# Maps Python types to JSON type names. All numbers are parsed as floats.
JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def _traverse_response_bodies(
    responses: DataFrame,
    extract_rows: Callable[[dict], Iterable[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Return the rows that ``extract_rows`` produces from each accepted response's parsed body, once per ``fetch_id``.

    Responses are deduplicated after extraction, so the extracted rows are shuffled instead of the bodies.
    """
    return_type = ArrayType(StructType.fromDDL(schema_ddl))
    arrow_type = to_arrow_type(return_type)

    def encode_strings(row: tuple) -> tuple:
        return tuple(
            value.encode(errors="replace") if isinstance(value, str) else value
            for value in row
        )

    def walk_body(body: str) -> pyarrow.Array:
        rows = list(extract_rows(json.loads(body, parse_int=float)))
        try:
            return pyarrow.array([rows], arrow_type)
        except UnicodeEncodeError:
            # JSON can contain lone surrogates, which UTF-8 cannot encode; replace them with "?" like Spark's parser.
            return pyarrow.array([list(map(encode_strings, rows))], arrow_type)

    @arrow_udf(return_type)
    def walk_batch(bodies: pyarrow.Array) -> pyarrow.Array:
        return pyarrow.concat_arrays([walk_body(body.as_py()) for body in bodies])

    extracted = with_column_evaluated_once(
        accepted(responses), "findings", walk_batch("body")
    ).drop("body")
    return (
        extracted.dropDuplicates(["fetch_id"])
        .selectExpr("*", "inline(findings)")
        .drop("findings")
    )


def profile_json_paths(responses: DataFrame) -> DataFrame:
    """Count accepted responses and feeds per JSON path and type, with first-seen and last-seen timestamps."""

    def extract_typed_paths(document: dict) -> list[tuple[str, str]]:
        # Process all values at a path together, so each path string is built once however often it occurs.
        seen = set()
        stack = [(key, [value]) for key, value in document.items()]
        while stack:
            path, values = stack.pop()
            value_types = set(map(type, values))
            seen.update((path, JSON_TYPES[value_type]) for value_type in value_types)
            if list in value_types:
                stack.append(
                    (
                        f"{path}[]",
                        [
                            item
                            for value in values
                            if type(value) is list
                            for item in value
                        ],
                    )
                )
            if dict in value_types:
                objects = [value for value in values if type(value) is dict]
                for key in set().union(*objects):
                    stack.append(
                        (
                            f"{path}.{key}",
                            [value[key] for value in objects if key in value],
                        )
                    )
        return sorted(seen)

    return (
        _traverse_response_bodies(
            responses, extract_typed_paths, "json_path string, json_type string"
        )
        .groupBy("json_path", "json_type")
        .agg(
            count("*").alias("responses"),
            count_distinct("feed_id").alias("feeds"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in raw bulletins: which fields occur, when each first appeared, and which have mixed types."""
    return profile_json_paths(load_responses(spark, data_dir))


def flatten_entry_fields(responses: DataFrame) -> DataFrame:
    """Return one row per non-object value in each raw entry, recursing into objects but not arrays."""

    def iter_flattened_fields(document: dict) -> Iterator[tuple]:
        for entry_index, entry in enumerate(document["Vulnerability"]):
            stack = list(entry.items()) if type(entry) is dict else []
            while stack:
                name, value = stack.pop()
                value_type = type(value)
                if value_type is dict:
                    stack.extend(
                        (f"{name}_{key}", child) for key, child in value.items()
                    )
                    continue
                text = (
                    value
                    if value_type is str
                    else str(value).lower() if value_type is bool else None
                )
                number = (
                    value
                    if value_type is float
                    else len(value) if value_type is list else None
                )
                yield entry_index, name, JSON_TYPES[value_type], text, number

    schema_ddl = "entry_index int, field_name string, json_type string, text_value string, number_value double"
    return _traverse_response_bodies(responses, iter_flattened_fields, schema_ddl).drop(
        "feed_id", "doc_key", "fetched_at"
    )


def raw_entry_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw entries of any shape into ``parent_child`` fields, including those that no schema declares."""
    return flatten_entry_fields(load_responses(spark, data_dir))
