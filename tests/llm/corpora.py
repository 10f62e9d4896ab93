"""Synthetic documents for testing the corpus operators."""

import re
from random import Random

from pyspark.sql.functions import array, col, create_map, expr, lit, struct

from patchloom.sources.scratch import materialize


def generate_words(seed, count, letters="abcdefghijklmnop"):
    """Generate a list of ``count`` random words. Different seeds share almost no word n-grams."""
    rng = Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(count)]


def text(seed, count, **options):
    return " ".join(generate_words(seed, count, **options))


def replace_random_words(words, fraction, seed):
    """Return a copy of ``words`` with about ``fraction`` of them replaced."""
    rng = Random(seed)
    return [
        f"edit{rng.randrange(10**9)}" if rng.random() < fraction else word
        for word in words
    ]


def split_words(value):
    return re.findall(r"[^\x20\x09-\x0D]+", value or "")


def make_materialized_df(spark, rows, schema="doc_id long, text string"):
    return materialize(spark.createDataFrame(rows, schema).coalesce(3))


def make_edge_case_rows():
    """Return rows with nulls, blank and very long texts, unusual whitespace, a duplicate row and a duplicate id."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c "),
        (9003, "one"),
        (9004, "ÉTÉ été 漢字 🙂\x00 \x1c <|endoftext|> <s>"),
        (9005, text("long", 60_000)),
        (9006, "x" * 70_000),
        (9007, text("twice", 40)),
        (9007, text("twice", 40)),
        (9008, text("first", 30)),
        (9008, text("second", 30)),
        (None, text("nameless", 30)),
        (None, None),
    ]


def add_conflicting_columns(docs):
    """Add columns of hard-to-handle types, with names that collide with the operators' internal columns."""
    names = [
        "key",
        "block",
        "shard",
        "row",
        "node",
        "label",
        "result",
        "pool",
        "number",
        "_0",
        "a.b",
        "`",
    ]
    values = [
        create_map(lit("id"), "doc_id"),
        expr("timestamp'2024-02-29 12:00:00Z'"),
        struct(array("doc_id").alias("ids")),
        col("doc_id").cast("decimal(12, 2)"),
    ]
    return docs.select(
        "*", *(values[i % len(values)].alias(name) for i, name in enumerate(names))
    )
