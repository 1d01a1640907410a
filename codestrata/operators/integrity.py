"""Integrity checks for tables that have no enforced keys or constraints.

Each check returns its violations: ``project_name``, the ``offending_key`` as an array of strings, and ``n_found``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from codestrata.frames import lookup_join, with_group_aggregates
from codestrata.schemas import COMMIT_KEY, PROJECT_KEY


def _format_violations(
    df: DataFrame, key: Sequence[str], count_sql: str = "1L"
) -> DataFrame:
    key_sql = ", ".join(f"string({name})" for name in key if name not in PROJECT_KEY)
    return df.selectExpr(
        *PROJECT_KEY, f"array({key_sql}) AS offending_key", f"{count_sql} AS n_found"
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, each with its number of extra rows."""
    return _format_violations(
        df.groupBy(*key).count().where("count > 1"), key, "count - 1"
    )


def find_unmatched_keys(
    df: DataFrame, key: Sequence[str], reference_df: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct keys with no match in ``reference_df``, joining ``on`` part of the key (default: all of it)."""
    on = on or key
    return _format_violations(
        lookup_join(
            df.select(*key).distinct(), reference_df.select(*on), on, "left_anti"
        ),
        key,
    )


def shared_commits(commits: DataFrame) -> DataFrame:
    """Return the commits whose hash also occurs in another project, as happens with forks."""
    project_counts = with_group_aggregates(
        commits.select(*COMMIT_KEY).distinct(),
        ["commit_hash"],
        "count(*) AS n_projects",
    )
    return _format_violations(project_counts.where("n_projects > 1"), COMMIT_KEY)
