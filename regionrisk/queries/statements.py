"""Reference SQL statements that define the expected result of each query.

A statement may reference other statements as tables. It declares these dependencies on its first line as
``-- uses: a, b``.
"""

from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with the given name exists."""
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """Build a self-contained DuckDB query over the raw tables, with dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _load_sql_files()[name].partition("\n")[0]
    dependencies = (
        first_line.removeprefix(_DEPENDENCY_PREFIX).replace(",", " ").split()
        if first_line.startswith(_DEPENDENCY_PREFIX)
        else []
    )
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dependency in dependencies
                    for cte_name in _resolve_dependencies(dependency)
                ),
                name,
            ]
        )
    )
