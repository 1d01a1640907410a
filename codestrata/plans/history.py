"""Commit history queries: versions, releases, files and activity."""

from pyspark.sql import DataFrame, SparkSession

from codestrata.frames import ProjectFilter
from codestrata.operators import activity, cooccurrence, lineage, links, versions
from codestrata.plans.tables import open_tables

TECH_DEBT_PATTERN = r"\b(refactor\w*|clean[ -]?up|tech(nical)? debt)\b"


def version_history(
    spark: SparkSession, source_dir: str, projects: ProjectFilter = None
) -> DataFrame:
    """Return each project's versions that have commits, ranked both oldest first and newest first."""
    tables = open_tables(spark, source_dir, projects)
    return versions.version_history(tables.project_versions, tables.git_commit_release)


def commit_next_release(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each commit to the first tagged version dated at or after it."""
    tables = open_tables(spark, source_dir)
    return versions.assign_to_next_release(tables.commit_rows, tables.project_versions)


def interval_versions(
    spark: SparkSession, source_dir: str, interval_days: int = 60
) -> DataFrame:
    """Split each project's history into versions more than ``interval_days`` apart, ignoring tags."""
    return versions.build_interval_versions(
        open_tables(spark, source_dir).commit_rows, interval_days
    )


def commit_interval_versions(
    spark: SparkSession, source_dir: str, interval_days: int = 60
) -> DataFrame:
    """Assign each commit to an interval version in history order."""
    commits = open_tables(spark, source_dir).commit_rows
    return versions.assign_in_history_order(
        commits, versions.build_interval_versions(commits, interval_days)
    )


def release_by_ancestry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each commit to the first release that contains it, using commit ancestry rather than dates."""
    tables = open_tables(spark, source_dir)
    return lineage.assign_releases_by_ancestry(
        tables.commit_rows, tables.project_versions
    )


def release_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the commits, authors, issues, changed lines and refactorings in each release."""
    tables = open_tables(spark, source_dir)
    return activity.release_summary(
        tables.project_versions,
        tables.git_commit_release,
        tables.commit_rows,
        tables.git_commit_jira,
        tables.change_rows,
        tables.refactoring_miner,
    )


def search_commits(
    spark: SparkSession, source_dir: str, pattern: str = TECH_DEBT_PATTERN
) -> DataFrame:
    """Return commits whose message matches a regex. The default pattern matches refactoring and tech debt work."""
    return links.search_commits(open_tables(spark, source_dir).commit_rows, pattern)


def file_hotspots(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """Return each project's top Java files by combined change frequency and complexity."""
    tables = open_tables(spark, source_dir)
    return activity.file_hotspots(tables.commit_rows, tables.change_rows, top)


def change_coupling(
    spark: SparkSession, source_dir: str, min_together: int = 3
) -> DataFrame:
    """Return pairs of Java files that frequently change in the same commit, with their coupling strength."""
    return cooccurrence.compute_change_coupling(
        open_tables(spark, source_dir).change_rows, min_together
    )


def file_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Track files across renames, grouping each file's paths under one identity with a total change count."""
    return lineage.compute_file_lineage(open_tables(spark, source_dir).change_rows)


def approx_distinct_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct counts of changed files and authors by project and year, by project, by year and overall."""
    tables = open_tables(spark, source_dir)
    return activity.estimate_distinct_activity(tables.commit_rows, tables.change_rows)
