"""Run the built-in detectors and stage their findings as reports.

Reports are written in the same format as the ``smell_reports`` and ``refactoring_reports`` exports. Each job
returns the findings that the standard loaders parse from those reports.
"""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codestrata.detectors.refactorings import detect_refactorings
from codestrata.detectors.smells import detect_smells
from codestrata.frames import ProjectFilter, filter_by_projects, lookup_join
from codestrata.plans.resuming import process_pending
from codestrata.plans.snapshots import get_pending_versions
from codestrata.plans.tables import DerivedTables, open_tables
from codestrata.runtime import materialize
from codestrata.schemas import COMMIT_KEY, PROJECT_KEY
from codestrata.sources import refactoring_reports, smell_reports
from codestrata.sources.warehouse import Warehouse


def generate_smell_reports(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    versions_per_step: int | None = None,
    projects: ProjectFilter = None,
    *,
    waiting: DataFrame | None = None,
) -> DataFrame:
    """Detect smells in every source root of each pending snapshot and write them to ``generated_smell_reports``.

    Completed versions are skipped when resuming an interrupted run. Callers that have already called
    :func:`get_pending_versions` for these projects can pass the result as ``waiting``.
    """
    tables = DerivedTables(spark, source_dir, projects)
    pending_versions = waiting or get_pending_versions(tables)
    source_files = tables.exports.documents("source_files")

    def build_reports(files: DataFrame) -> DataFrame:
        return smell_reports.as_reports(materialize(detect_smells(files)))

    warehouse = Warehouse(spark, warehouse_dir)
    reports = process_pending(
        warehouse,
        "generated_smell_reports",
        pending_versions,
        source_files,
        build_reports,
        versions_per_step,
    )
    return smell_reports.findings(smell_reports.parse(reports))


def generate_refactoring_reports(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    report_id: int | None = None,
    projects: ProjectFilter = None,
) -> DataFrame:
    """Detect refactorings in the declared projects' main-branch commits and write ``generated_refactoring_reports``.

    Commits without findings are included so that coverage can be measured. ``report_id`` defaults to the current
    epoch time in milliseconds, so later runs supersede earlier ones.
    """
    tables = open_tables(spark, source_dir, projects)
    declared_projects = tables.projects.select(*PROJECT_KEY)
    main_branch_commits = filter_by_projects(
        tables.commit_rows.where("in_main_branch"), declared_projects
    )
    commits = materialize(
        main_branch_commits.groupBy(*COMMIT_KEY).agg(
            F.min("commit_seq").alias("commit_seq")
        )
    )
    refactorings = detect_refactorings(
        lookup_join(tables.change_rows, commits, COMMIT_KEY, "left_semi"), commits
    )
    report_rows = materialize(
        refactorings.unionByName(commits.select(*COMMIT_KEY), allowMissingColumns=True)
    )

    table = Warehouse(spark, warehouse_dir).table("generated_refactoring_reports")
    table.replace(
        refactoring_reports.to_reports(
            report_rows, report_id or time.time_ns() // 10**6
        ),
        declared_projects,
    )
    return refactoring_reports.findings(refactoring_reports.parse(table.read()))
