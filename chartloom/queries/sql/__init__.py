"""Reference DuckDB SQL that defines each query's expected result over the input tables.

A file can declare other files as dependencies in a ``-- uses:`` line and reference them as tables.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a reference SQL implementation."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def _read_sql(name: str) -> str:
    (path,) = _SQL_DIR.glob(f"**/{name}.sql")
    return path.read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Return the transitive dependencies of ``sql`` in topological order."""
    dependencies: dict[str, str] = {}
    for line in _USES_PATTERN.findall(sql):
        for name in line.split(", "):
            dependencies |= {
                **_resolve_dependencies(_read_sql(name)),
                name: _read_sql(name),
            }
    return dependencies


def prepend_ctes(sql: str) -> str:
    """Return ``sql`` as a single statement with its dependencies prepended as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{body})" for name, body in _resolve_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def build_statement(name: str) -> str:
    """Build the complete SQL statement for the query ``name``."""
    return prepend_ctes(_read_sql(name))
