"""Normalize bulletins into eight flat tables."""

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from patchloom.plans.flat_tables import (
    HEADLINE_FIELDS,
    build_child_table,
    build_entry_table,
    build_product_table,
    select_entry_fields,
)
from patchloom.schema import (
    NOTES,
    REMEDIATIONS,
    REVISIONS,
    SCORES,
    STATUSES,
    THREATS,
    ALL_ENTRY_FIELDS,
)
from patchloom.session import temporary_settings
from patchloom.sources.month_folders import (
    PARQUET,
    UNSORTED_WRITES,
    by_month,
    lies_by_month,
    read_months,
    replace_months,
)
from patchloom.sources.scratch import create_scratch_folder
from patchloom.sources.tables import load_archive

CHILD_TABLES = {
    "revisions": REVISIONS,
    "scores": SCORES,
    "notes": NOTES,
    "statuses": STATUSES,
    "threats": THREATS,
    "remediations": REMEDIATIONS,
}


def build_flat_tables(bulletins: DataFrame) -> dict[str, DataFrame]:
    """Build the eight tables, keyed by name. Each reads only its own columns, so the total cost is about one scan."""
    child_tables = {
        name: build_child_table(
            select_entry_fields(bulletins, ["CVE", list_name]), list_name
        )
        for name, list_name in CHILD_TABLES.items()
    }
    parent_table = build_entry_table(select_entry_fields(bulletins, HEADLINE_FIELDS))
    return {
        "vulnerabilities": parent_table,
        **child_tables,
        "products": build_product_table(bulletins),
    }


def normalize(bulletins: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Overwrite the bulletins' month partitions in the eight tables under ``output_dir`` and return the stored tables.

    Flattened rows are several times the size of the archive, so they are written without a shuffle or sort, unless
    the input is so poorly clustered by month that this would produce many small files.
    """
    spark = bulletins.sparkSession
    tables = build_flat_tables(bulletins)
    is_clustered = lies_by_month(bulletins)

    @inheritable_thread_target(spark)
    def write_table(name: str) -> DataFrame:
        replace_months(
            by_month(tables[name], is_clustered),
            f"{output_dir}/{name}",
            PARQUET,
            bulletins,
        )
        return read_months(spark, f"{output_dir}/{name}", PARQUET, tables[name].schema)

    # The writes are independent, so run them concurrently to keep the executors busy.
    with temporary_settings(
        spark, UNSORTED_WRITES if is_clustered else {}
    ), ThreadPoolExecutor(len(tables)) as pool:
        return dict(zip(tables, pool.map(write_table, tables)))


def count_table_rows(tables: dict[str, DataFrame], bulletins: DataFrame) -> DataFrame:
    """Count rows per month and table, reporting zero where a bulletin month has no rows in a table."""
    table_name = explode(lit(list(tables))).alias("table_name")
    zeros = (
        bulletins.select("doc_key")
        .distinct()
        .select("doc_key", table_name, lit(0).alias("rows"))
    )
    ones = (
        table.select("doc_key", lit(name), lit(1)) for name, table in tables.items()
    )
    return (
        reduce(DataFrame.union, ones, zeros)
        .groupBy("doc_key", "table_name")
        .agg(F.sum("rows").alias("row_count"))
    )


def normalize_bulletins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the archive into the eight flat tables and return row counts per month and table."""
    archive = load_archive(spark, data_dir, ALL_ENTRY_FIELDS, tree=True).drop(
        "fetched_at"
    )
    return count_table_rows(
        normalize(archive, output_dir or create_scratch_folder(spark, "flat-tables")),
        archive,
    )
