"""Reference implementations of the job outputs, in plain DuckDB SQL over the exports.

The queries live in the ``sql`` directories next to the jobs, one file per result. They are written for clarity
rather than speed, and the tests compare each job's output with its reference query. A query may select from
another by name.
"""

import re
from functools import cache
from importlib import resources

_PACKAGES = ("codestrata.plans", "codestrata.streaming")


@cache
def _load_sql_files() -> dict[str, str]:
    sql_dirs = (resources.files(package).joinpath("sql") for package in _PACKAGES)
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
        if file.name.endswith(".sql")
    }


def names() -> set[str]:
    """Return the names of the results that have a reference query."""
    return set(_load_sql_files())


def statement(name: str) -> str:
    """Build a self-contained query for a result, with its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_build_order(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_build_order(name: str) -> list[str]:
    dependencies = [
        table
        for table in re.findall(
            r"\b(?:FROM|JOIN|UNPIVOT)\s+(\w+)", _load_sql_files()[name]
        )
        if table in _load_sql_files()
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dependency in dependencies
                    for cte_name in _resolve_build_order(dependency)
                ),
                name,
            ]
        )
    )
