"""File system utilities for jobs, supporting any file system that Spark is configured to access."""

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in a folder, or an empty list if the folder does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def has_data_files(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains anything that Spark would not skip as hidden. Stops at the first match."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = file_system.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        if not statuses.next().getPath().getName().startswith((".", "_")):
            return True
    return False


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the size of ``df``'s source tables from plan statistics, without a scan. Unknown sizes count as 0."""
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        leaf_nodes.apply(i).stats().sizeInBytes() for i in range(leaf_nodes.size())
    )
    return sum(size for size in sizes if size < default_size)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent folders, unless the file already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def pin_setting(spark: SparkSession, folder: str, setting: str, value: object) -> str:
    """Return a folder's pinned value for ``setting`` as a string. The first call stores ``value`` in a marker file."""
    prefix = f"_{setting}="
    for name in list_folder(spark, folder):
        if name.startswith(prefix):
            return name.removeprefix(prefix)
    touch(spark, f"{folder}/{prefix}{value}")
    return str(value)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file, raising ``OSError`` if the destination exists or the rename fails."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if exists(spark, new_path) or not file_system.rename(
        hadoop_path, _resolve_hadoop_path(spark, new_path)[1]
    ):
        raise OSError(f"cannot rename {path} to {new_path}")


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return a path as an absolute URI, resolved against the session's default file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def make_temporary_folder(
    spark: SparkSession, parent: str, label: str
) -> tuple[str, Callable[[], None]]:
    """Create a uniquely named folder in ``parent`` that is deleted when the application exits.

    Returns its path and a cleanup callback that deletes just this folder earlier.
    """
    path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)

    return path, cleanup
