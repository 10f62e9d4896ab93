"""Top-N selection and deduplication within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order_by``, with a 1-based row number in ``rank_col``.

    Spark applies the limit both before and after the shuffle, so each input partition sends at most ``n`` rows
    per group, regardless of group size.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= n)


def get_latest_rows(
    df: DataFrame, keys: Sequence[Column | str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``version_cols``."""
    return top_n_per_group(
        df, keys, [desc(name) for name in version_cols], 1, "_place"
    ).drop("_place")
