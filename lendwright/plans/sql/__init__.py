"""DuckDB reference queries that the tests compare with each job's output.

No job runs these queries. They are written for clarity, not for scale, and read the portfolio's
tables by name. A ``-- uses: a, b`` directive includes other queries as CTEs.
"""

from __future__ import annotations

import re
from importlib import resources


def _read_sql_file(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Return the transitive dependencies of ``sql``, keyed by name, in topological order."""
    dependencies: dict[str, str] = {}
    for names in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for name in names.split(", "):
            text = _read_sql_file(name)
            dependencies.update({**_resolve_dependencies(text), name: text})
    return dependencies


def complete(sql: str) -> str:
    """Return ``sql`` with its dependencies prepended as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{text})" for name, text in _resolve_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def build_statement(name: str) -> str:
    """Build a self-contained query from ``<name>.sql`` and its dependencies."""
    return complete(_read_sql_file(name))
