"""DuckDB SQL versions of the queries, used as an independent check and a readable definition.

Each file is named after its query. A first line ``-- uses: a, b`` lists the files that it depends
on. The raw inputs must be registered as views under their own names.
"""

from __future__ import annotations

from collections.abc import Iterable
from importlib.resources import files

_DEPENDENCY_PREFIX = "-- uses:"


def build_statement(name: str) -> str:
    """Build the SQL statement for a query, including all its dependencies."""
    return with_dependencies([name], f"SELECT * FROM {name}")


def with_dependencies(names: Iterable[str], select_sql: str) -> str:
    """Prepend the named queries and their transitive dependencies to a SELECT as CTEs."""
    cte_bodies: dict[str, str] = {}

    def add_cte(name: str) -> None:
        body = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
        if body.startswith(_DEPENDENCY_PREFIX):
            for dependency in (
                body.splitlines()[0].removeprefix(_DEPENDENCY_PREFIX).split(",")
            ):
                add_cte(dependency.strip())
        cte_bodies.setdefault(name, body)

    for name in names:
        add_cte(name)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in cte_bodies.items()
    )
    return f"WITH {ctes}\n{select_sql}"


def has_statement(name: str) -> bool:
    """Return whether a query has a SQL version. Trained-model and workbook queries do not."""
    return (files(__name__) / f"{name}.sql").is_file()
