"""Scratch storage in the cluster's shared checkpoint directory, where results survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from patchloom.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch block", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir
    if context.master == "local" or context.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def _create_scoped_folder(
    spark: SparkSession, label: str
) -> tuple[str, Callable[[], None]]:
    path, cleanup = files.make_temporary_folder(
        spark, _get_checkpoint_dir(spark), f"patchloom-{label}"
    )
    if scope := _current_scope.get():
        scope.callback(cleanup)
    return path, cleanup


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder scoped to the Spark application, or to the enclosing :func:`short_lived` block."""
    return _create_scoped_folder(spark, label)[0]


@contextmanager
def short_lived() -> Iterator[None]:
    """On exit, delete the scratch folders this thread created in the block, so long-running streams don't leak them."""
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def _read_back(rows: DataFrame, folder: str) -> DataFrame:
    return rows.sparkSession.read.schema(rows.schema).parquet(files.escape_glob(folder))


def overwrite_table(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` to ``folder`` as Parquet, overwriting any existing table, and return the stored table."""
    rows.write.parquet(folder, mode="overwrite")
    return _read_back(rows, folder)


def create_table(rows: DataFrame, folder: str) -> DataFrame:
    """Like :func:`overwrite_table`, but fail if ``folder`` already exists, leaving it unchanged."""
    rows.write.parquet(folder)
    return _read_back(rows, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a scratch table and return that table.

    This truncates lineage like ``checkpoint()``. It also enables column pruning downstream and gives the
    planner accurate size statistics, where estimation errors would otherwise compound across loop iterations.
    """
    folder = create_scratch_folder(rows.sparkSession, "table")
    rows.write.parquet(folder, mode="append")
    return _read_back(rows, folder)


def materialize_with_count(
    rows: DataFrame, count_expr: Column
) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the value of ``count_expr``, observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, count_expr.alias("measure"))
    )
    return materialized_df, observation.get["measure"]


class LoopCheckpoint:
    """Checkpoint for the state of an iterative algorithm. Only the latest version is kept on disk."""

    def __init__(self) -> None:
        self._remove_latest: Callable[[], None] = lambda: None

    def advance(self, rows: DataFrame, count_expr: Column) -> tuple[DataFrame, int]:
        """Like :func:`materialize_with_count`, but delete the previous version once ``rows`` are written."""
        folder, cleanup = _create_scoped_folder(rows.sparkSession, "step")
        observation = Observation()
        rows.observe(observation, count_expr.alias("measure")).write.parquet(
            folder, mode="append"
        )
        self._remove_latest()
        self._remove_latest = cleanup
        return _read_back(rows, folder), observation.get["measure"]
