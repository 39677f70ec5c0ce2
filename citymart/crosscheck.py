"""Reference SQL for cross-checking query results on a second engine.

Each query's SQL is stored next to its code, uses the DuckDB dialect, and references the archived tables by
name. It can also reference any other ``.sql`` file in the package by its file stem.
"""

import re
from functools import cache
from pathlib import Path


def crosscheck_sql(name: str) -> str:
    """Return the statement in ``<name>.sql``, with the SQL files it depends on prepended as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_files()[cte]})" for cte in _resolve_dependencies(name)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_load_sql_files()[name]})"
        if ctes
        else _load_sql_files()[name]
    )


def has_crosscheck(name: str) -> bool:
    return name in _load_sql_files()


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the names of the SQL files a statement transitively depends on, in topological order."""
    dependencies = []
    for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_files()[name]):
        if source in _load_sql_files():
            dependencies += [*_resolve_dependencies(source), source]
    return list(dict.fromkeys(dependencies))
