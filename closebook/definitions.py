"""Reference SQL definitions of the job results.

Each package stores them in its ``sql`` directory, one file per result. They run on DuckDB against
views named after the raw tables, and favour simplicity over scalability. They serve both as a
readable specification of each job's output and as an independent test oracle.

A definition can reference another by its file name.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_sql_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_load_sql_definitions())


def definition(name: str) -> str:
    """Return a definition as a standalone query, with its dependencies prepended as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in _TABLE_NAME_PATTERN.findall(
            _load_sql_definitions()[cte_name]
        ):
            if dependency in _load_sql_definitions() and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{_load_sql_definitions()[cte_name]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
