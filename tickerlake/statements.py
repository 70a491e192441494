"""Reference SQL, in the DuckDB dialect, that the queries are tested against."""

from collections.abc import Callable
from importlib import resources


def plain_sql(query: Callable) -> str | None:
    """Load `sql/<query name>.sql` from the query's package, or return None if it is missing."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
