"""Tests for flattening structs, prefixing and dropping columns, unnesting arrays and pruning schemas."""

import pytest

from patchloom.operators.nested import (
    drop_columns,
    flatten_structs,
    prefix_columns,
    unnest,
)
from patchloom.schema import ENTRY_SCHEMA, prune_schema


def test_flatten_structs_expands_nested_structs_and_preserves_arrays(spark):
    schema = (
        "`a.b` int, s struct<`c``d`: struct<e: string>, items: array<struct<f: int>>>"
    )
    flat_df = flatten_structs(
        spark.createDataFrame([(1, (("x",), [(2,)])), (2, None)], schema)
    )
    assert flat_df.columns == ["a.b", "s_c`d_e", "s_items"]
    assert flat_df.collect() == [(1, "x", [(2,)]), (2, None, None)]


def test_flatten_structs_accepts_custom_separator(spark):
    assert flatten_structs(
        spark.createDataFrame([], "s struct<a: int>"), "."
    ).columns == ["s.a"]


def test_flatten_structs_rejects_column_name_collisions(spark):
    with pytest.raises(ValueError, match="A_b, a_b"):
        flatten_structs(spark.createDataFrame([], "A_b int, a struct<b: int>"))


def test_prefix_columns_skips_excluded_columns(spark):
    assert prefix_columns(
        spark.createDataFrame([], "k int, v int"), "T_", spare=["k"]
    ).columns == ["k", "T_v"]


def test_drop_columns_raises_on_missing_column_only_when_strict(spark):
    df = spark.createDataFrame([], "k int, v int")
    assert drop_columns(df, "v", "absent").columns == ["k"]
    with pytest.raises(KeyError, match="absent"):
        drop_columns(df, "v", "absent", strict=True)


def test_unnest_returns_one_row_per_element(spark):
    rows = [(1, [((5,),), None, ((5,),)]), (2, []), (3, None)]
    flat_df = unnest(
        spark.createDataFrame(rows, "k int, items array<struct<a: struct<b: int>>>"),
        "items",
        ["k"],
    )
    assert flat_df.columns == ["k", "a_b"]
    assert flat_df.collect() == [(1, 5), (1, None), (1, 5)]


def test_prune_schema_preserves_field_order_and_fully_selected_structs():
    pruned_schema = prune_schema(
        ENTRY_SCHEMA, ["Threats.Description.Value", "CWE.ID", "CWE", "Threats.Type"]
    )
    assert pruned_schema.simpleString() == (
        "struct<CWE:struct<ID:string,Value:string>,Threats:array<struct<Type:bigint,Description:struct<Value:string>>>>"
    )


@pytest.mark.parametrize("path", ["Threat", "Threats.Kind", "CVE.Value"])
def test_prune_schema_rejects_unknown_fields(path):
    with pytest.raises(KeyError):
        prune_schema(ENTRY_SCHEMA, [path])
