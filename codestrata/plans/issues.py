"""Queries on issues and their logged time. A ``time_spent`` of null or 0 is treated as no logged time."""

from pyspark.sql import DataFrame, SparkSession

from codestrata.frames import ProjectFilter
from codestrata.operators import discretize, effort, issues, lineage, outliers
from codestrata.plans.tables import open_tables
from codestrata.runtime import materialize
from codestrata.schemas import PROJECT_KEY

_CLASS_COUNT_BY_COLUMN = {"class_3": 3, "class_5": 5}


def issue_times(
    spark: SparkSession, source_dir: str, projects: ProjectFilter = None
) -> DataFrame:
    """Return the time spent on each issue with logged time, numbered by issue key within each project."""
    return issues.with_key_position(_get_logged_times(spark, source_dir, projects))


def latest_issue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each project's most recently created issue, the high-water mark for the next tracker export."""
    return issues.get_latest_issues(open_tables(spark, source_dir).issue_rows)


def time_spent_histogram(
    spark: SparkSession, source_dir: str, bin_seconds: int = 600
) -> DataFrame:
    """Compute a histogram of time spent per project, with ten-minute bins by default."""
    return issues.compute_time_histogram(
        _get_logged_times(spark, source_dir), bin_seconds
    )


def trim_near_max(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filter out issues whose time spent is within 10% of their project's maximum."""
    return outliers.trim_near_max(
        _get_logged_times(spark, source_dir), "time_spent", PROJECT_KEY
    )


def trim_p95(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filter out issues whose time spent is at or above their project's exact 95th percentile."""
    return outliers.trim_quantile(
        _get_logged_times(spark, source_dir), "time_spent", PROJECT_KEY
    )


def discretize_quantile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bin time spent per project into both three and five classes of roughly equal frequency."""
    return discretize.discretize_by_frequency(
        _get_logged_times(spark, source_dir),
        "time_spent",
        _CLASS_COUNT_BY_COLUMN,
        PROJECT_KEY,
    )


def discretize_width(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bin time spent per project into both three and five equal-width classes."""
    return discretize.discretize_by_width(
        _get_logged_times(spark, source_dir),
        "time_spent",
        _CLASS_COUNT_BY_COLUMN,
        PROJECT_KEY,
    )


def discretize_kmeans(
    spark: SparkSession, source_dir: str, n_classes: int = 3
) -> DataFrame:
    """Cluster time spent across all projects into ordered classes with k-means, after removing outliers."""
    trimmed_df = materialize(trim_p95(spark, source_dir).drop("cutoff"))
    return discretize.discretize_by_kmeans(trimmed_df, "time_spent", n_classes)


def effort_by_refactoring_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the mean and median time spent on issues involving each refactoring type."""
    tables = open_tables(spark, source_dir)
    return effort.aggregate_effort_by_refactoring_type(
        tables.links_with_time.where("time_spent <> 0"), tables.refactoring_miner
    )


def tangled_issue_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find groups of issues that share commits, directly or transitively, and whose features thus double-count work."""
    return lineage.find_tangled_issue_groups(
        open_tables(spark, source_dir).links_with_time
    )


def _get_logged_times(
    spark: SparkSession, source_dir: str, projects: ProjectFilter = None
) -> DataFrame:
    return issues.filter_issues_with_logged_time(
        open_tables(spark, source_dir, projects).issue_rows
    )
