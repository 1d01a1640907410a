"""Filters and aggregations of the change table shared by several operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codestrata.functions.paths import has_java_extension
from codestrata.schemas import COMMIT_KEY

LINE_TOTAL_AGGS = (
    "sum(lines_added) AS lines_added",
    "sum(lines_removed) AS lines_removed",
    "count(*) AS n_changes",
)


def filter_java_changes(changes: DataFrame) -> DataFrame:
    """Return changes whose new path is a ``.java`` file, including additions and excluding deletions."""
    return changes.where(has_java_extension("new_path"))


def filter_java_modifications(changes: DataFrame) -> DataFrame:
    """Return changes to ``.java`` files that exist both before and after the change."""
    return filter_java_changes(changes).where("old_path IS NOT NULL")


def deduplicate_changes(changes: DataFrame, *select_exprs: str) -> DataFrame:
    """Return the commit key and the SQL expressions ``select_exprs`` for each distinct change.

    Projecting before deduplicating keeps the shuffle small. Changes restored from extracts have no ``file_no``,
    so they are identified by a hash of their paths.
    """
    dedup_key = "coalesce(file_no, xxhash64(old_path, '', new_path)) AS _identity"
    return (
        changes.selectExpr(*COMMIT_KEY, dedup_key, *select_exprs)
        .distinct()
        .drop("_identity")
    )


def sum_lines_per_commit(changes: DataFrame) -> DataFrame:
    """Return total ``lines_added``, ``lines_removed`` and ``n_changes`` per commit."""
    return (
        deduplicate_changes(changes, "lines_added", "lines_removed")
        .groupBy(*COMMIT_KEY)
        .agg(*map(F.expr, LINE_TOTAL_AGGS))
    )
