"""DuckDB reference queries that the tests compare against job output.

A query may select from the input tables and from other queries, referenced by file name.
"""

import re
from pathlib import Path

_FOLDER = Path(__file__).parent


def names() -> set[str]:
    """Return the names of all reference queries."""
    return {path.stem for path in _FOLDER.glob("*.sql")}


def _collect_dependencies(name: str, resolved: dict[str, str]) -> dict[str, str]:
    sql = (_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        if dependency in names() and dependency not in resolved:
            _collect_dependencies(dependency, resolved)
    resolved[name] = sql
    return resolved


def build_query(name: str) -> str:
    """Build a self-contained query with its dependencies as common table expressions."""
    ctes = (
        f"{table} AS (\n{sql})"
        for table, sql in _collect_dependencies(name, {}).items()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
