"""Check the raw exports, which enforce no keys or constraints, for duplicates and referential integrity violations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codestrata.frames import union_all
from codestrata.operators.integrity import (
    find_duplicate_keys,
    shared_commits,
    find_unmatched_keys,
)
from codestrata.plans.tables import DerivedTables
from codestrata.schemas import (
    CHANGE_KEY,
    COMMIT_KEY,
    ISSUE_KEY,
    PACKAGE_VERSION_KEY,
    PROJECT_KEY,
)
from codestrata.sources.warehouse import Warehouse


def integrity_audit(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count violations per project and check, and write the offending keys to ``integrity_offenders``."""
    tables = DerivedTables(spark, source_dir)
    commits = tables.commit_rows
    commit_keys = commits.select(*COMMIT_KEY).distinct()
    modified_files = tables.exports["modified_files"]
    parents = commits.selectExpr(*PROJECT_KEY, "explode(parents) AS commit_hash").where(
        "commit_hash IS NOT NULL"
    )
    checks = {
        "repeated_commits": find_duplicate_keys(commits, COMMIT_KEY),
        "repeated_changes": find_duplicate_keys(modified_files, CHANGE_KEY),
        "repeated_issues": find_duplicate_keys(tables.issue_rows, ISSUE_KEY),
        "undeclared_commits": find_unmatched_keys(
            commits, COMMIT_KEY, tables.projects, on=PROJECT_KEY
        ),
        "unknown_parents": find_unmatched_keys(parents, COMMIT_KEY, commit_keys),
        "unknown_changed_commits": find_unmatched_keys(
            modified_files, COMMIT_KEY, commit_keys
        ),
        "unknown_refactored_commits": find_unmatched_keys(
            tables.refactoring_miner, COMMIT_KEY, commit_keys
        ),
        "unknown_tagged_commits": find_unmatched_keys(
            tables.project_versions, COMMIT_KEY, commit_keys
        ),
        "unversioned_commits": find_unmatched_keys(
            commits, COMMIT_KEY, tables.git_commit_release
        ),
        "unmeasured_smell_packages": find_unmatched_keys(
            tables.designite_smells, PACKAGE_VERSION_KEY, tables.static_metrics
        ),
        "shared_commits": shared_commits(commits),
    }
    violations = union_all(
        result_df.withColumn("check_name", F.lit(name))
        for name, result_df in checks.items()
    )
    published_df = Warehouse(spark, warehouse_dir).publish(
        "integrity_offenders", violations
    )
    return published_df.groupBy(*PROJECT_KEY, "check_name").agg(
        F.expr("sum(n_found) AS n_found")
    )
