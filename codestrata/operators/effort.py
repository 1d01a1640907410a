"""Aggregate time logged on issues by refactoring type and by package."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codestrata.frames import with_group_aggregates
from codestrata.functions.text import label_name
from codestrata.operators.quantiles import compute_group_quantiles
from codestrata.runtime import materialize
from codestrata.schemas import COMMIT_KEY, ISSUE_KEY, PACKAGE_VERSION_KEY


def aggregate_effort_by_refactoring_type(
    logged_links: DataFrame, refactorings: DataFrame
) -> DataFrame:
    """Return the mean and exact median ``time_spent`` of the issues linked to each refactoring type."""
    per_commit = (
        refactorings.where("refactoring_type IS NOT NULL")
        .groupBy(*COMMIT_KEY, label_name("refactoring_type").alias("refactoring_type"))
        .agg(F.expr("count(*) AS n"))
    )
    per_issue = materialize(
        logged_links.join(per_commit, COMMIT_KEY)
        .groupBy("refactoring_type", *ISSUE_KEY, "time_spent")
        .agg(F.expr("sum(n) AS n"))
        .drop(*ISSUE_KEY)
    )
    totals = per_issue.groupBy("refactoring_type").agg(
        F.expr("sum(n) AS n_refactorings"),
        F.expr("count(*) AS n_issues"),
        F.expr("avg(time_spent) AS mean_time"),
    )
    medians = compute_group_quantiles(
        per_issue, "time_spent", [Fraction(1, 2)], ["refactoring_type"]
    )
    return totals.join(medians, "refactoring_type").selectExpr(
        "* EXCEPT (quantiles)", "quantiles[0].value AS median_time"
    )


def aggregate_effort_by_package(
    packages: DataFrame, smells: DataFrame, static_metrics: DataFrame
) -> DataFrame:
    """Allocate each issue's time equally across the files it changed, then sum per package version."""
    file_counts = materialize(
        packages.groupBy(*ISSUE_KEY, "package", "version", "time_spent").agg(
            F.expr("count(*) AS n_files")
        )
    )
    package_effort = (
        with_group_aggregates(file_counts, ISSUE_KEY, "sum(n_files) AS n_issue_files")
        .groupBy(*PACKAGE_VERSION_KEY)
        .agg(
            F.expr("count(*) AS n_issues"),
            F.expr("sum(time_spent / n_issue_files * n_files) AS time_spent"),
        )
    )
    return (
        package_effort.join(
            smells.groupBy(*PACKAGE_VERSION_KEY).count(), PACKAGE_VERSION_KEY, "left"
        )
        .join(static_metrics, PACKAGE_VERSION_KEY, "left")
        .selectExpr(
            *package_effort.columns,
            "coalesce(count, 0) AS n_smells",
            "pkg_loc",
            "try_divide(time_spent, pkg_loc) AS seconds_per_line",
        )
    )
