"""Per-project row counts across several tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codestrata.frames import string_array, union_all
from codestrata.operators.changes import LINE_TOTAL_AGGS
from codestrata.schemas import COMMIT_KEY, PROJECT_KEY


def count_rows(tables: Mapping[str, DataFrame], output_column: str) -> DataFrame:
    """Count rows per ``project_name`` and ``table_name``, omitting combinations with no rows."""
    tagged_rows = union_all(
        df.selectExpr(*PROJECT_KEY, f"'{name}' AS table_name")
        for name, df in tables.items()
    )
    return tagged_rows.groupBy(*PROJECT_KEY, "table_name").agg(
        F.expr(f"count(*) AS {output_column}")
    )


def count_rows_per_project(
    projects: DataFrame, tables: Mapping[str, DataFrame], output_column: str
) -> DataFrame:
    """Return :func:`count_rows` for exactly the given projects, including zero counts."""
    project_tables = projects.select(
        *PROJECT_KEY, F.explode(string_array(tables)).alias("table_name")
    )
    return project_tables.join(
        count_rows(tables, output_column), [*PROJECT_KEY, "table_name"], "left"
    ).fillna(0, output_column)


def pivot_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Pivot :func:`count_rows` to one row per project and one column per table."""
    columns = (
        F.expr(f"sum(IF(table_name = '{name}', n, 0)) AS {name}") for name in tables
    )
    return count_rows(tables, "n").groupBy(*PROJECT_KEY).agg(*columns)


def count_rows_per_commit(
    commits: DataFrame,
    changes: DataFrame,
    releases: DataFrame,
    links: DataFrame,
    refactorings: DataFrame,
) -> DataFrame:
    """Return each stored commit with its ``version``, if any, and its issue, change, line and refactoring counts.

    Every join and aggregation uses only the commit key, so identically bucketed tables are never shuffled.
    """
    table_aggs = (
        (links, ["count(*) AS n_issues"]),
        (changes, LINE_TOTAL_AGGS),
        (refactorings, ["count(*) AS n_refactorings"]),
    )
    commit_stats = commits.select(*COMMIT_KEY, "commit_seq").join(
        releases.select(*COMMIT_KEY, "version"), COMMIT_KEY, "left"
    )
    base_columns = commit_stats.columns
    for df, aggs in table_aggs:
        commit_stats = commit_stats.join(
            df.groupBy(*COMMIT_KEY).agg(*map(F.expr, aggs)), COMMIT_KEY, "left"
        )
    return commit_stats.fillna(0, commit_stats.drop(*base_columns).columns)
