"""DuckDB SQL reference implementations, used to verify query results independently.

Each statement is stored in the ``sql`` directory next to its query's module and is named after the query function.
It expects the input tables to be registered as views of the same name, and favors clear correctness over scalability.
"""

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def _get_sql_path(package: str, name: str) -> Traversable:
    return files(package) / "sql" / f"{name}.sql"


def _get_query_sql_path(query: Callable) -> Traversable:
    return _get_sql_path(query.__module__.rpartition(".")[0], query.__name__)


def has_sql(query: Callable) -> bool:
    """Return whether the query has a SQL reference implementation."""
    return _get_query_sql_path(query).is_file()


def _read_shared_ctes(name: str) -> str:
    return _get_sql_path("patchloom.plans", name).read_text(encoding="utf-8")


def prepend_shared_ctes(statement: str) -> str:
    """Make a statement self-contained by prepending the shared CTEs it may reference."""
    subquery = statement.replace(
        "$report_relations", _read_shared_ctes("report_relations")
    )
    return f"{_read_shared_ctes('shared_relations')}SELECT * FROM (\n{subquery}\n)"


def get_query_sql(query: Callable) -> str:
    """Return a self-contained SQL statement equivalent to the query with its default settings."""
    return prepend_shared_ctes(_get_query_sql_path(query).read_text(encoding="utf-8"))
