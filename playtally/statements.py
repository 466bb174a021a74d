"""Reference implementations of the reports in DuckDB SQL, which the tests compare results against.

The statements live in the ``sql`` directory next to their reports and favour clarity over
scalability. A first line such as ``-- needs: legs, players`` declares a statement's dependencies,
which are prepended as common table expressions.
"""

from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- needs:"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text()
        for path in Path(__file__).parent.glob("**/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order."""
    first_line = _load_sql_files()[name].partition("\n")[0]
    if not first_line.startswith(_DEPENDENCY_PREFIX):
        return []
    direct_deps = [
        dep.strip() for dep in first_line.removeprefix(_DEPENDENCY_PREFIX).split(",")
    ]
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in (*_resolve_dependencies(dep), dep)
        )
    )


def has_statement(name: str) -> bool:
    """Return whether a result has a reference SQL statement. Estimates and models have none."""
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """Build a self-contained query over views named after the telemetry tables."""
    ctes = [
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in (*_resolve_dependencies(name), name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
