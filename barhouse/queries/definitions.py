"""Reference SQL definitions of the queries, written in DuckDB's dialect against a snapshot's tables.

Tests use them to compute expected results; the library never runs them. A file may start with
``-- uses: a, b`` to declare dependencies on other files, which are then available as named CTEs.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def get_definition(name: str) -> str:
    """Build a self-contained SQL statement for the named query, including its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    if uses_match := re.match(r"-- uses: (.*)", sql):
        for dependency in uses_match[1].split(", "):
            _collect_dependencies(dependency, ctes)
    ctes.setdefault(name, sql)
