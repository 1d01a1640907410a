"""Load the warehouse from the raw exports.

Each load overwrites only the rows of the projects present in its exports, optionally filtered by ``projects``.
Loads are therefore idempotent and safe to rerun after an interruption at any point.
"""

from collections.abc import Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codestrata.frames import AllProjectsExcept, ProjectFilter
from codestrata.operators import links
from codestrata.operators.inventory import count_rows_per_commit, count_rows_per_project
from codestrata.plans.tables import DerivedTables, StoredTables
from codestrata.runtime import run_in_parallel, materialize, get_partition_count
from codestrata.schemas import PROJECT_KEY, WAREHOUSE_SCHEMAS
from codestrata.sources import issue_pages, records, refactoring_reports, smell_reports
from codestrata.sources.exports import Exports
from codestrata.sources.warehouse import COMMIT_TABLES, Warehouse

# The exports that each table is derived from.
_EXPORTS_BY_TABLE = {
    "projects": ["project_declarations"],
    "project_versions": ["tag_logs"],
    "git_commits": ["commit_records"],
    "git_commits_changes": ["modified_files"],
    "git_commit_release": ["commit_records", "tag_logs"],
    "git_commit_jira": ["commit_records", "tracker_issues"],
    "jira_issues": ["tracker_issues", "issue_pages"],
    "refactoring_miner": ["refactoring_reports"],
    "designite_smells": ["smell_reports"],
    "static_metrics": ["file_measures"],
}

# Tables loaded from reports, mapped to their parser module and the quarantine table for malformed records.
_REPORT_BACKED_TABLES = {
    "refactoring_miner": (refactoring_reports, "rejected_refactoring_reports"),
    "designite_smells": (smell_reports, "rejected_smell_records"),
}


def load_projects(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    projects: ProjectFilter = None,
) -> DataFrame:
    """Load ``projects`` from the declarations, keeping the latest declaration for each project name."""
    return _load_table(spark, source_dir, warehouse_dir, projects, "projects")


def load_project_versions(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    projects: ProjectFilter = None,
) -> DataFrame:
    """Load ``project_versions`` from the tag logs, including each version's position and predecessor."""
    return _load_table(spark, source_dir, warehouse_dir, projects, "project_versions")


def load_commits(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    projects: ProjectFilter = None,
) -> DataFrame:
    """Load ``git_commits`` and return the commits with author and committer local times."""
    commits = _load_table(spark, source_dir, warehouse_dir, projects, "git_commits")
    return records.with_local_times(commits)


def load_commit_changes(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    projects: ProjectFilter = None,
) -> DataFrame:
    """Load ``git_commits_changes``: each changed file with normalized paths and added and removed line counts."""
    return _load_table(
        spark, source_dir, warehouse_dir, projects, "git_commits_changes"
    )


def load_commit_versions(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    projects: ProjectFilter = None,
) -> DataFrame:
    """Load ``git_commit_release``: the tagged version of each commit, assigned in history order."""
    return _load_table(spark, source_dir, warehouse_dir, projects, "git_commit_release")


def load_commit_issue_links(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    projects: ProjectFilter = None,
) -> DataFrame:
    """Load ``git_commit_jira``, linking each issue to the commits in the same project that reference its key."""
    return _load_table(spark, source_dir, warehouse_dir, projects, "git_commit_jira")


def load_refactorings(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    projects: ProjectFilter = None,
) -> DataFrame:
    """Load ``refactoring_miner`` from the JSON reports; invalid reports go to ``rejected_refactoring_reports``."""
    return _load_table(spark, source_dir, warehouse_dir, projects, "refactoring_miner")


def load_smells(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    projects: ProjectFilter = None,
) -> DataFrame:
    """Load ``designite_smells`` from the CSV reports; records with too few fields go to ``rejected_smell_records``."""
    return _load_table(spark, source_dir, warehouse_dir, projects, "designite_smells")


def load_static_metrics(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    projects: ProjectFilter = None,
) -> DataFrame:
    """Load ``static_metrics``: the analyser's file-level metrics, summed and averaged per package version."""
    return _load_table(spark, source_dir, warehouse_dir, projects, "static_metrics")


def load_issue_pages(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    projects: ProjectFilter = None,
) -> DataFrame:
    """Parse the saved tracker pages into ``page_issues``, with one typed row per issue per page."""
    exports = Exports(spark, source_dir, projects)
    table = Warehouse(spark, warehouse_dir).table("page_issues")
    parsed_df = issue_pages.parse_issue_observations(
        exports.documents("issue_pages")
    ).drop("fetched_at")
    table.replace(parsed_df, exports.projects_in("issue_pages"))
    return table.read()


def load_colocated(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    projects: ProjectFilter = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Load the five commit tables with identical bucketing and return their row counts per commit.

    Bucketing lets this job and downstream feature jobs join and aggregate all five without a shuffle. ``n_buckets``
    defaults to the warehouse's existing bucket count, or to the number of shuffle partitions for a new warehouse.
    """
    tables = DerivedTables(spark, source_dir, projects)
    warehouse = Warehouse(spark, warehouse_dir)
    if n_buckets is None:
        n_buckets = warehouse.history("git_commits").n_buckets or get_partition_count(
            spark
        )

    def load_bucketed_table(name: str) -> DataFrame:
        table = warehouse.history(name)
        table.bucket(n_buckets)
        _overwrite_project_rows(
            tables,
            warehouse,
            name,
            tables.exports.projects_in(*_EXPORTS_BY_TABLE[name]),
        )
        table.compact()
        return table.read()

    return count_rows_per_commit(
        *run_in_parallel(
            spark, *(partial(load_bucketed_table, name) for name in COMMIT_TABLES)
        )
    )


def autopopulate_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    project: str | None = None,
    interval_days: int | None = None,
) -> DataFrame:
    """Load all ten tables for one or all declared projects and return the stored row counts per project.

    Issues include their latest state from the saved tracker pages. Commit-issue links are built from the stored
    commits and issues once both are loaded. If ``interval_days`` is set, versions use that interval instead of tags.
    """
    exports = Exports(spark, source_dir)
    if project is None:
        selected_projects = get_declared_projects(exports)
        # There are few undeclared projects, so they can be filtered out without shuffling the exports.
        exported_projects = exports.projects_in(
            *dict.fromkeys(chain(*_EXPORTS_BY_TABLE.values()))
        )
        project_filter = AllProjectsExcept(
            materialize(
                exported_projects.join(selected_projects, PROJECT_KEY, "left_anti")
            )
        )
    else:
        selected_projects, project_filter = get_declared_projects(exports, [project]), [
            project.lower()
        ]
    tables = DerivedTables(spark, source_dir, project_filter, interval_days)
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.exists():
        warehouse.create()

    def load_table(name: str) -> None:
        _overwrite_project_rows(tables, warehouse, name, selected_projects)

    def load_and_link() -> None:
        run_in_parallel(
            spark,
            partial(load_table, "git_commits"),
            partial(load_table, "jira_issues"),
        )
        stored_tables = StoredTables(warehouse, project_filter)
        links_df = links.link_issues_to_commits(
            stored_tables.git_commits, stored_tables.jira_issues
        )
        warehouse.history("git_commit_jira").replace_projects(
            links_df, selected_projects
        )

    independent_tables = [
        name
        for name in WAREHOUSE_SCHEMAS
        if name not in ("git_commits", "jira_issues", "git_commit_jira")
    ]
    run_in_parallel(
        spark,
        load_and_link,
        *(partial(load_table, name) for name in independent_tables),
    )
    return count_rows_per_project(
        selected_projects,
        {name: warehouse[name] for name in WAREHOUSE_SCHEMAS},
        "n_rows",
    )


def get_declared_projects(
    exports: Exports, names: Sequence[str] | None = None, main_branch: str | None = None
) -> DataFrame:
    """Return the declared projects, optionally filtered by name and main branch. Raise if a name is undeclared."""
    declared_df = records.get_latest_declarations(exports["project_declarations"])
    if names is not None:
        requested_names = {name.lower() for name in names}
        declared_df = declared_df.where(
            F.col("project_name").isin(sorted(requested_names))
        )
        undeclared_names = requested_names - {
            row.project_name for row in declared_df.select(*PROJECT_KEY).collect()
        }
        if undeclared_names:
            raise ValueError(
                f"undeclared projects: {', '.join(sorted(undeclared_names))}"
            )
    if main_branch is not None:
        declared_df = declared_df.where(F.col("repo_main_branch") == main_branch)
    return materialize(declared_df.select(*PROJECT_KEY))


def build_table_rows(tables: DerivedTables, name: str) -> DataFrame:
    """Build the rows to load into a table. Issues are merged with their latest state from the saved tracker pages."""
    if name == "jira_issues":
        return issue_pages.get_latest_states(
            tables.exports.documents("issue_pages"), tables.issue_rows
        )
    return getattr(tables, name)


def _overwrite_project_rows(
    tables: DerivedTables, warehouse: Warehouse, name: str, scope: DataFrame
) -> None:
    """Overwrite a table's rows for the projects in ``scope``. Reports are parsed once for both findings and rejects."""
    if name not in _REPORT_BACKED_TABLES:
        warehouse.history(name).replace_projects(build_table_rows(tables, name), scope)
        return
    report_parser, quarantine_table = _REPORT_BACKED_TABLES[name]
    parsed_df = materialize(report_parser.read(tables.exports))
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.history(name).replace_projects(
            report_parser.findings(parsed_df), scope
        ),
        lambda: warehouse.table(quarantine_table).replace(
            report_parser.rejected(parsed_df), scope
        ),
    )


def _load_table(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    projects: ProjectFilter,
    name: str,
) -> DataFrame:
    tables = DerivedTables(spark, source_dir, projects)
    warehouse = Warehouse(spark, warehouse_dir)
    _overwrite_project_rows(
        tables, warehouse, name, tables.exports.projects_in(*_EXPORTS_BY_TABLE[name])
    )
    return warehouse[name]
