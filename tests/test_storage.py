"""Tests for month partitions, keyed tables and scratch storage."""

import csv
from types import SimpleNamespace

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patchloom.sources import files
from patchloom.sources.scratch import (
    LoopCheckpoint,
    materialize,
    create_scratch_folder,
    short_lived,
)

# Synthetic cell values that tend to break CSV writers and readers.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    '"',
    '""',
    ",",
    "\\",
    '\\"',
    "a\r\nb",
    "\r",
    "\n",
    "#",
    " é教\U0001f600 ",
    "null",
    "﻿",
]
CELL_STRATEGY = (
    st.sampled_from(EDGE_CASE_STRINGS)
    | st.text(st.sampled_from("a ,\"\\\r\n\t\x00#'é"))
    | st.text()
)
NUMBER_STRATEGY = st.none() | st.floats(allow_nan=False, allow_infinity=False)


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, value int")


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_dir = create_scratch_folder(spark, "test")
    second_dir = create_scratch_folder(spark, "test")
    assert first_dir != second_dir
    assert first_dir.startswith(spark.conf.get("spark.checkpoint.dir", "/"))


def test_short_lived_deletes_only_folders_created_in_its_scope(spark):
    materialized_df = materialize(spark.range(3))
    with short_lived():
        scoped_dir = create_scratch_folder(spark, "test")
        assert files.exists(spark, scoped_dir)
    unscoped_dir = create_scratch_folder(spark, "test")
    assert (
        files.exists(spark, scoped_dir),
        files.exists(spark, unscoped_dir),
        materialized_df.count(),
    ) == (False, True, 3)


def test_loop_checkpoint_retains_only_latest_iteration(spark):
    checkpoint = LoopCheckpoint()
    df = spark.range(3)
    checkpoint_files = []
    for _ in range(3):
        df, total = checkpoint.advance(df.selectExpr("id + 1 AS id"), F.sum("id"))
        checkpoint_files.append(df.inputFiles()[0])
    assert [files.exists(spark, path) for path in checkpoint_files] == [
        False,
        False,
        True,
    ]
    assert (total, sorted(df.collect())) == (12, [(3,), (4,), (5,)])


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )
