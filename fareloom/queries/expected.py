"""Reference implementations of each query in plain DuckDB SQL, used to validate the Spark jobs.

``sql/<module>/<name>.sql`` contains one SELECT over the landing store's tables. It may reference other
files' results by name. The SQL is written to be easy to verify, not to scale.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in Path(__file__).with_name("sql").glob("*/*.sql")
}


def names() -> set[str]:
    """Return the names of all relations defined in SQL: queries and their shared intermediate steps."""
    return set(_SQL_FILES)


def _resolve_dependencies(name: str, resolved: dict[str, str]) -> dict[str, str]:
    sql_text = _SQL_FILES[name].read_text(encoding="utf-8")
    for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql_text):
        if dependency in _SQL_FILES and dependency not in resolved:
            _resolve_dependencies(dependency, resolved)
    resolved[name] = sql_text
    return resolved


def sql(name: str) -> str:
    """Build a self-contained SQL statement for the named relation, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql_text})"
        for cte_name, sql_text in _resolve_dependencies(name, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
