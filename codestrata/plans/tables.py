"""Access to the ten warehouse tables, either read from storage or derived directly from the raw exports."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from codestrata.frames import ProjectFilter, filter_by_projects
from codestrata.operators import links, snapshots, versions
from codestrata.schemas import ISSUE_KEY, WAREHOUSE_SCHEMAS
from codestrata.sources import records, refactoring_reports, smell_reports, tag_logs
from codestrata.sources.exports import Exports
from codestrata.sources.warehouse import Warehouse

_TABLE_NAME_BY_ATTRIBUTE = {
    "commit_rows": "git_commits",
    "change_rows": "git_commits_changes",
    "issue_rows": "jira_issues",
}


class DerivedTables:
    """Lazy DataFrames over the exports, exposed as attributes named after the warehouse tables.

    Versions come from tags or, with ``interval_days``, from splitting the commit history at that interval.

    ``commit_rows``, ``change_rows`` and ``issue_rows`` may contain duplicates. They are intended for operators that
    handle duplicates themselves, which avoids shuffling messages, diffs and descriptions just to deduplicate.
    """

    is_colocated = False

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        projects: ProjectFilter = None,
        interval_days: int | None = None,
    ):
        self.exports = Exports(spark, source_dir, projects)
        self.interval_days = interval_days

    @cached_property
    def commit_rows(self) -> DataFrame:
        return self.exports["commit_records"]

    @cached_property
    def change_rows(self) -> DataFrame:
        return records.to_change_rows(self.exports["modified_files"])

    @cached_property
    def issue_rows(self) -> DataFrame:
        return self.exports["tracker_issues"]

    @cached_property
    def projects(self) -> DataFrame:
        return records.projects(self.exports["project_declarations"])

    @cached_property
    def project_versions(self) -> DataFrame:
        if self.interval_days is None:
            return tag_logs.parse_tag_versions(self.exports["tag_logs"])
        interval_versions_df = versions.build_interval_versions(
            self.commit_rows, self.interval_days
        )
        return interval_versions_df.selectExpr("*", "version AS version_path")

    @cached_property
    def git_commits(self) -> DataFrame:
        return records.commits(self.commit_rows)

    @cached_property
    def git_commits_changes(self) -> DataFrame:
        return records.deduplicate_changes(self.exports["modified_files"])

    @cached_property
    def git_commit_release(self) -> DataFrame:
        return versions.assign_in_history_order(self.commit_rows, self.project_versions)

    @cached_property
    def git_commit_jira(self) -> DataFrame:
        return links.link_issues_to_commits(self.commit_rows, self.issue_rows)

    @cached_property
    def links_with_time(self) -> DataFrame:
        """Issue-commit links with each issue's ``time_spent``."""
        return links.link_issues_to_commits(
            self.commit_rows, self.issue_rows, "time_spent"
        )

    @cached_property
    def jira_issues(self) -> DataFrame:
        return records.deduplicate_issues(self.issue_rows)

    @cached_property
    def refactoring_miner(self) -> DataFrame:
        return refactoring_reports.findings(refactoring_reports.read(self.exports))

    @cached_property
    def designite_smells(self) -> DataFrame:
        return smell_reports.findings(smell_reports.read(self.exports))

    @cached_property
    def static_metrics(self) -> DataFrame:
        return snapshots.compute_package_metrics(
            snapshots.normalize_file_measures(self.exports["file_measures"])
        )


class StoredTables:
    """Tables read from a warehouse, exposed under the same attribute names as in :class:`DerivedTables`."""

    def __init__(self, warehouse: Warehouse, projects: ProjectFilter = None):
        self._warehouse = warehouse
        self._projects = projects

    def __getattr__(self, name: str) -> DataFrame:
        table_name = _TABLE_NAME_BY_ATTRIBUTE.get(name, name)
        if table_name not in WAREHOUSE_SCHEMAS:
            raise AttributeError(name)
        return filter_by_projects(self._warehouse[table_name], self._projects)

    @property
    def is_colocated(self) -> bool:
        """Whether ``git_commits_changes`` is read as a table bucketed by commit."""
        return self._warehouse.history("git_commits_changes").n_buckets is not None

    @property
    def links_with_time(self) -> DataFrame:
        """Issue-commit links with each issue's ``time_spent``."""
        return self.git_commit_jira.distinct().join(
            self.jira_issues.select(*ISSUE_KEY, "time_spent").distinct(), ISSUE_KEY
        )


Tables = DerivedTables | StoredTables


def open_tables(
    spark: SparkSession,
    source_dir: str,
    projects: ProjectFilter = None,
    interval_days: int | None = None,
) -> Tables:
    """Open the tables in ``source_dir``, a warehouse or an exports directory, optionally filtered by project.

    With ``interval_days``, versions are built from the commits at that interval, overriding tagged or stored versions.
    """
    warehouse = Warehouse(spark, source_dir)
    if not warehouse.exists():
        return DerivedTables(spark, source_dir, projects, interval_days)
    tables = StoredTables(warehouse, projects)
    if interval_days is not None:
        tables.project_versions = versions.build_interval_versions(
            tables.commit_rows, interval_days
        )
        tables.git_commit_release = versions.assign_in_history_order(
            tables.commit_rows, tables.project_versions
        )
    return tables
