"""DuckDB equivalents of the queries that can be expressed in SQL, stored as ``sql/<query name>.sql``."""

from collections.abc import Callable
from importlib.resources import files


def get_corpus_sql(query: Callable) -> str | None:
    """Return the SQL equivalent of ``query``, or None if there is none. The SQL reads views named after the tables."""
    sql_file = files("patchloom.llm") / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
