"""Skew-resistant window operations over ordered groups of any size.

A regular window sorts each group in a single task. These operators range-partition the rows evenly by key and sort
order, so a hot key spans many partitions. The window runs within each partition, and a one-row summary per partition
carries the state across partition boundaries. Keys must not be null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    least,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from patchloom.sources.scratch import materialize

_RANGE_COLUMN = "_range"
_CARRY_COLUMN = "_carried"
_WindowAggregate = Callable[[str, WindowSpec], Column]


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_range_carry(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    summary: Column,
    combine: _WindowAggregate,
) -> DataFrame:
    """Add each row's range partition ID and the result of ``combine`` over its key's earlier partition summaries."""
    # Materialize because range boundaries are sampled, and both uses below must see the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            _RANGE_COLUMN, spark_partition_id()
        )
    )
    summaries = partitioned.groupBy(*keys, _RANGE_COLUMN).agg(
        summary.alias(_CARRY_COLUMN)
    )
    carry = summaries.withColumn(
        _CARRY_COLUMN,
        combine(_CARRY_COLUMN, _preceding_rows_window(keys, [_RANGE_COLUMN])),
    )
    # Only a partition's first key can continue from an earlier one, so at most one row per partition is broadcast.
    return partitioned.join(
        broadcast(carry.dropna(subset=[_CARRY_COLUMN])), [*keys, _RANGE_COLUMN], "left"
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the last non-null ``value_col`` in the key's preceding rows, or null if there is none."""

    def last_non_null(column: str, window: WindowSpec) -> Column:
        return last(column, ignorenulls=True).over(window)

    summary = max_by(value_col, when(col(value_col).isNotNull(), struct(*order_by)))
    previous = coalesce(
        last_non_null(
            value_col, _preceding_rows_window([*keys, _RANGE_COLUMN], order_by)
        ),
        _CARRY_COLUMN,
    )
    return (
        _with_range_carry(df, keys, order_by, summary, last_non_null)
        .withColumn(output_col, previous)
        .drop(_RANGE_COLUMN, _CARRY_COLUMN)
    )


def with_running_min(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the minimum ``value_col`` in the key's preceding rows, or null if there is none."""

    def window_min(column: str, window: WindowSpec) -> Column:
        return F.min(column).over(window)

    running_min = least(
        window_min(value_col, _preceding_rows_window([*keys, _RANGE_COLUMN], order_by)),
        _CARRY_COLUMN,
    )
    return (
        _with_range_carry(df, keys, order_by, F.min(value_col), window_min)
        .withColumn(output_col, running_min)
        .drop(_RANGE_COLUMN, _CARRY_COLUMN)
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add each row's 1-based ``position`` within its key and the inclusive ``running_total`` of ``value_col``."""

    def build_summary(count: Column, total: Column) -> Column:
        return struct(count.alias("count"), total.alias("total"))

    def combine_summaries(column: str, window: WindowSpec) -> Column:
        count = F.sum(f"{column}.count").over(window)
        return when(
            count > 0, build_summary(count, F.sum(f"{column}.total").over(window))
        )

    running_window = (
        Window.partitionBy(*keys, _RANGE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partitioned = _with_range_carry(
        df,
        keys,
        order_by,
        build_summary(F.count("*"), F.sum(value_col)),
        combine_summaries,
    )
    totals = {
        "position": F.count("*").over(running_window)
        + zeroifnull(f"{_CARRY_COLUMN}.count"),
        "running_total": F.sum(value_col).over(running_window)
        + zeroifnull(f"{_CARRY_COLUMN}.total"),
    }
    return partitioned.withColumns(totals).drop(_RANGE_COLUMN, _CARRY_COLUMN)


def as_of_join(
    probes: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    version_cols: Sequence[str],
    strict: bool = False,
) -> DataFrame:
    """Left join each probe row to the latest version of its key as of the probe's ``time_col``.

    ``version_cols`` lists the time column of ``versions``, followed by any tie-breakers. With ``strict``, a version
    must be older than the probe; otherwise equal times also match. Both sides are unioned into one timeline, so the
    cost is linear, whereas an equi-join on the key would pair every probe with every version.
    """
    payload = struct(
        *version_cols,
        *(name for name in versions.columns if name not in (*keys, *version_cols)),
    )
    version_events = versions.select(
        *keys,
        col(version_cols[0]).alias("_time"),
        lit(0).alias("_turn"),
        payload.alias("_own"),
    )
    # Salt with a row hash so that probes with the same key and time can be split across partitions.
    probe_events = probes.withColumns(
        {
            "_time": col(time_col),
            "_turn": lit(-1 if strict else 1),
            "_spread": xxhash64(*probes.columns),
        }
    )
    timeline = probe_events.unionByName(version_events, allowMissingColumns=True)
    matched = with_previous(
        timeline, keys, ["_time", "_turn", "_own", "_spread"], "_own", "_latest"
    )
    return matched.filter("_turn <> 0").select(*probes.columns, "_latest.*")
