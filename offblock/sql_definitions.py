"""Reference SQL definitions of the reports, written in DuckDB's dialect over the raw tables.

The files live in the ``sql`` folders next to the jobs. They favor clarity over scalability,
and the tests validate the Spark code against them. A file declares the definitions it
depends on with a ``-- uses: a, b`` line.
"""

import re
from importlib import resources

_SQL_FILES = {
    file.name.removesuffix(".sql"): file
    for package in ("offblock.plans", "offblock.streaming")
    for file in (resources.files(package) / "sql").iterdir()
}


def has_definition(name: str) -> bool:
    """Return whether a result has a SQL definition. Estimates and fitted models do not."""
    return name in _SQL_FILES


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _resolve_dependencies(query: str) -> dict[str, str]:
    """Return a query's transitive dependencies as name-to-SQL entries in topological order."""
    dependencies: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.+)$", query, flags=re.MULTILINE):
        for name in line.split(", "):
            sql = _read_sql(name)
            dependencies |= _resolve_dependencies(sql) | {name: sql}
    return dependencies


def inline_definitions(query: str) -> str:
    """Return the query as a self-contained statement, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_dependencies(query).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def get_definition(name: str) -> str:
    """Return the self-contained SQL statement that defines the named result."""
    return inline_definitions(_read_sql(name))
