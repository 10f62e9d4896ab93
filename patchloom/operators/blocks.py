"""Rewrite range joins between integer ranges and points as equi-joins, using dyadic intervals.

A *block* is an aligned interval whose length is a power of two. A range decomposes into a few disjoint blocks, and a
point lies in one block of each length. A point therefore shares exactly one block with each range that contains it,
and none with any other range.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit


def split_ranges_into_blocks(ranges: DataFrame) -> DataFrame:
    """Explode each half-open range ``[place, stop)`` into one row per ``block``. Requires ``place < stop``."""
    levels = ranges.selectExpr(
        "*", "explode(sequence(0, length(bin(stop - place)) - 1)) AS level"
    )
    block_bounds = levels.selectExpr(
        "*",
        "shiftright(place - 1, level) + 1 AS low",
        "shiftright(stop, level) AS high",
    )
    boundary_blocks_expr = "explode(array(if(low % 2 = 1, low, NULL), if(high % 2 = 1, high - 1, NULL))) AS number"
    blocks = (
        block_bounds.filter("low < high")
        .selectExpr("*", boundary_blocks_expr)
        .filter("number IS NOT NULL")
    )
    return blocks.select(*ranges.columns, expr("number * 64 + level AS block"))


def explode_enclosing_blocks(points: DataFrame, num_levels: int) -> DataFrame:
    """Explode each point into one row per ``level``, with the ``block`` of length ``2**level`` containing ``place``."""
    exploded = points.withColumn("level", explode(lit(list(range(num_levels)))))
    return exploded.withColumn("block", expr("shiftright(place, level) * 64 + level"))
