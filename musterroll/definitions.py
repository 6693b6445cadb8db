"""DuckDB reference queries that define each job's expected output with default arguments.

The queries favour clarity over speed and share no code with the jobs, so the two can be cross-checked. They live in the
``sql`` directory next to the jobs. A ``-- uses: a, b`` line declares other queries that are referenced as tables.
"""

import re
from importlib import resources

_SQL_FILES = {
    file.name.removesuffix(".sql"): file
    for package in ("musterroll.plans", "musterroll.streaming")
    for file in (resources.files(package) / "sql").iterdir()
}


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Load the named query with its dependencies inlined, so it reads only the HR tables."""
    return prepend_ctes(_read_sql_file(name))


def prepend_ctes(query: str) -> str:
    """Prepend the query's direct and transitive dependencies as common table expressions (CTEs)."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{_read_sql_file(name)})"
        for name in dict.fromkeys(_resolve_dependencies(query))
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def _read_sql_file(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _resolve_dependencies(query: str) -> list[str]:
    direct_deps = [
        name
        for line in re.findall(r"^-- uses: (.*)$", query, re.MULTILINE)
        for name in line.split(", ")
    ]
    return [
        name
        for dep in direct_deps
        for name in (*_resolve_dependencies(_read_sql_file(dep)), dep)
    ]
