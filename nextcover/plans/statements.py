"""Load the reference SQL that defines each job's expected result.

The SQL is written for readability and runs on a single node (DuckDB), over views named after the tables. The tests
compare each job against it. A ``-- uses: a, b`` line lets a file select from the results of ``a.sql`` and ``b.sql``.
"""

from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_USES_PREFIX = "-- uses:"


def _resolve_dependencies(name: str) -> list[str]:
    """Return a SQL file's direct and transitive dependencies in topological order."""
    lines = [
        line
        for line in _SQL_FILES[name].read_text().splitlines()
        if line.startswith(_USES_PREFIX)
    ]
    direct_deps = [
        dep.strip()
        for line in lines
        for dep in line.removeprefix(_USES_PREFIX).split(",")
    ]
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in [*_resolve_dependencies(dep), dep]
        )
    )


def has_sql_statement(name: str) -> bool:
    """Return whether the named job has a reference SQL file."""
    return name in _SQL_FILES


def build_sql_statement(name: str) -> str:
    """Build a self-contained query for the named job, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_SQL_FILES[cte_name].read_text()})"
        for cte_name in [*_resolve_dependencies(name), name]
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
