"""Analyses of code quality over time: metrics, smells and refactorings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codestrata.operators import columns, cooccurrence, evolution, statistics
from codestrata.plans.tables import DerivedTables, open_tables
from codestrata.runtime import materialize
from codestrata.schemas import COMMIT_KEY
from codestrata.sources import refactoring_reports
from codestrata.sources.exports import Exports
from codestrata.sources.warehouse import Warehouse
from codestrata.vocabulary import PACKAGE_METRICS, REFACTORING_TYPES

# Percentiles for the boundaries of five equal-frequency bins, the median, and two outlier thresholds.
CLASS_AND_OUTLIER_PERCENTS = (20, 40, 50, 60, 80, 95, 99)


def package_metric_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the change in each package's size and complexity between consecutive versions."""
    tables = open_tables(spark, source_dir)
    return evolution.package_metric_changes(
        materialize(tables.static_metrics), tables.project_versions
    )


def approx_metric_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute approximate bin boundaries and outlier thresholds for the seven package metrics across all projects."""
    metrics = open_tables(spark, source_dir).static_metrics
    return statistics.approximate_quantiles(
        metrics, PACKAGE_METRICS, CLASS_AND_OUTLIER_PERCENTS
    )


def smell_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the findings introduced and removed since the previous analysed version, per release and smell."""
    tables = DerivedTables(spark, source_dir)
    return evolution.compute_smell_changes(
        tables.designite_smells, _get_analysed_versions(tables)
    )


def smell_lifetimes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the number of consecutive analysed versions for which each smell persists in a package."""
    tables = DerivedTables(spark, source_dir)
    return evolution.smell_lifetimes(
        tables.designite_smells, _get_analysed_versions(tables)
    )


def refactoring_smell_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the change in package smell counts per refactoring type, and for packages with no refactorings."""
    tables = DerivedTables(spark, source_dir)
    return evolution.refactoring_smell_effect(
        tables.designite_smells,
        _get_analysed_versions(tables),
        tables.refactoring_miner,
        tables.git_commit_release,
    )


def refactoring_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, per project, the commits analysed by the refactoring detector and those with no refactorings found."""
    return refactoring_reports.compute_coverage(
        refactoring_reports.read(Exports(spark, source_dir))
    )


def refactoring_sets(
    spark: SparkSession, source_dir: str, min_commits: int = 3, one_in: int = 500
) -> DataFrame:
    """Mine frequent itemsets of refactoring types that co-occur in a commit."""
    return cooccurrence.mine_refactoring_itemsets(
        open_tables(spark, source_dir).refactoring_miner, min_commits, one_in
    )


def standardize_columns(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write per-commit refactoring counts as a wide table, keeping unknown labels, and return a column summary."""
    refactorings = materialize(
        open_tables(spark, source_dir).refactoring_miner.select(
            *COMMIT_KEY, "refactoring_type"
        )
    )
    pivoted = columns.pivot_labels(
        refactorings, COMMIT_KEY, "refactoring_type", REFACTORING_TYPES
    )
    published = Warehouse(spark, warehouse_dir).publish("commit_refactorings", pivoted)
    count_columns = published.columns[len(COMMIT_KEY) :]
    totals = (
        statistics.unpivot_columns(published, count_columns)
        .where("value <> 0")
        .groupBy("position")
        .agg(F.expr("sum(value) AS total"), F.expr("count(*) AS n_commits"))
    )
    return statistics.with_column_names(
        totals, count_columns, "column_name"
    ).selectExpr(
        "column_name",
        "position + 1 AS position",
        f"position >= {len(count_columns) - len(REFACTORING_TYPES)} AS in_vocabulary",
        "coalesce(total, 0D) AS total",
        "coalesce(n_commits, 0) AS n_commits",
    )


def _get_analysed_versions(tables: DerivedTables) -> DataFrame:
    return evolution.get_analysed_versions(
        tables.project_versions, tables.exports["smell_reports"]
    )
