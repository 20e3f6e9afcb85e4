"""Loaders for the DuckDB statements in `sql/`, which are independent reference implementations of the queries."""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_READ_NUMBER_PATTERN = re.compile(r"read_number\(([\w.]+)\)")


def list_statement_names() -> list[str]:
    """Return the sorted names of the queries that have a SQL statement."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def _read_shared_sql(name: str) -> str:
    return (_SQL_DIR / "shared" / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_view_dependencies(sql: str) -> dict[str, str]:
    views: dict[str, str] = {}
    for line in _USES_PATTERN.findall(sql):
        for name in line.split(", "):
            views |= _resolve_view_dependencies(_read_shared_sql(name)) | {
                name: _read_shared_sql(name)
            }
    return views


def _with_shared_views(sql: str) -> str:
    """Prepend the shared views named in the `uses` line as CTEs, and expand `read_number` macros."""
    views = _resolve_view_dependencies(sql) | {"result": sql}
    full_sql = (
        "WITH "
        + ",\n".join(f"{view} AS (\n{body})" for view, body in views.items())
        + "\nSELECT * FROM result"
    )
    return _READ_NUMBER_PATTERN.sub(
        lambda match: f"(\n{_read_shared_sql('read_number').replace('$raw', match[1])})",
        full_sql,
    )


def load_statement(name: str) -> str:
    """Load a query's SQL statement, ready to run against the input tables."""
    return _with_shared_views((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def load_shared_view(name: str) -> str:
    """Load a shared view as a standalone statement. Some views give exact values that bound nondeterministic queries."""
    return _with_shared_views(_read_shared_sql(name))
