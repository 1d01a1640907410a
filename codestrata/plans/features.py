"""Feature tables per issue and per package version.

A *timed* issue has a non-null ``time_spent``, including 0. With ``wide=True``, count arrays are expanded into
one named column per refactoring type or smell.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codestrata.frames import ProjectFilter
from codestrata.operators import columns, effort, features
from codestrata.plans.configuration import FeatureConfig
from codestrata.plans.tables import Tables, open_tables
from codestrata.runtime import run_in_parallel, materialize, materialize_all
from codestrata.schemas import COMMIT_KEY, PACKAGE_VERSION_KEY
from codestrata.sources.warehouse import Warehouse


def issue_commit_metrics(
    spark: SparkSession, source_dir: str, projects: ProjectFilter = None
) -> DataFrame:
    """Compute the Java code churn of each issue's released commits, whether or not the issue is timed."""
    tables = open_tables(spark, source_dir, projects)
    released_links = features.join_links_to_releases(
        tables.git_commit_jira, tables.git_commit_release
    )
    return features.issue_commit_metrics(
        released_links, features.compute_java_churn(tables.change_rows)
    )


def issue_packages(
    spark: SparkSession, source_dir: str, projects: ProjectFilter = None
) -> DataFrame:
    """Return the package and version of every existing Java file changed by a timed issue's commits."""
    return _get_issue_packages(open_tables(spark, source_dir, projects))


def issue_package_metrics(
    spark: SparkSession, source_dir: str, projects: ProjectFilter = None
) -> DataFrame:
    """Sum the size and complexity metrics of the packages modified by each timed issue."""
    tables = open_tables(spark, source_dir, projects)
    return features.sum_over_packages(
        _get_issue_packages(tables), tables.static_metrics
    )


def issue_smells(
    spark: SparkSession,
    source_dir: str,
    wide: bool = False,
    projects: ProjectFilter = None,
) -> DataFrame:
    """Sum the smell counts of the packages modified by each timed issue."""
    tables = open_tables(spark, source_dir, projects)
    smells = features.package_smells(tables.designite_smells)
    return _widen_if_requested(
        features.sum_over_packages(_get_issue_packages(tables), smells), wide
    )


def issue_refactorings(
    spark: SparkSession,
    source_dir: str,
    wide: bool = False,
    projects: ProjectFilter = None,
) -> DataFrame:
    """Count the refactorings in each timed issue's commits by type."""
    tables = open_tables(spark, source_dir, projects)
    return _widen_if_requested(
        features.issue_refactorings(_get_timed_links(tables), tables.refactoring_miner),
        wide,
    )


def package_metrics(
    spark: SparkSession, source_dir: str, projects: ProjectFilter = None
) -> DataFrame:
    """Return the seven size and complexity metrics for each package version, without writing to the warehouse."""
    return open_tables(spark, source_dir, projects).static_metrics


def package_refactorings(
    spark: SparkSession,
    source_dir: str,
    wide: bool = False,
    projects: ProjectFilter = None,
) -> DataFrame:
    """Count the refactorings linked to timed issues by type for each package version."""
    tables = open_tables(spark, source_dir, projects)
    return _widen_if_requested(
        features.package_refactorings(
            _get_released_timed_links(tables), tables.refactoring_miner
        ),
        wide,
    )


def package_smells(
    spark: SparkSession,
    source_dir: str,
    wide: bool = False,
    projects: ProjectFilter = None,
) -> DataFrame:
    """Count smells by type for each package version."""
    return _widen_if_requested(
        features.package_smells(
            open_tables(spark, source_dir, projects).designite_smells
        ),
        wide,
    )


def package_version_dataset(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    projects: ProjectFilter = None,
) -> DataFrame:
    """Write the size, complexity, refactoring and smell features of each package version as one wide table."""
    tables = open_tables(spark, source_dir, projects)
    dataset = features.merge_package_features(
        tables.static_metrics,
        features.package_refactorings(
            _get_released_timed_links(tables), tables.refactoring_miner
        ),
        features.package_smells(tables.designite_smells),
    )
    return columns.pack_count_lists(
        Warehouse(spark, warehouse_dir).publish(
            "package_version_dataset", columns.expand_count_lists(dataset)
        )
    )


def package_effort(
    spark: SparkSession, source_dir: str, projects: ProjectFilter = None
) -> DataFrame:
    """Allocate logged time to the modified packages and return it with each package's size and smell count."""
    tables = open_tables(spark, source_dir, projects)
    return effort.aggregate_effort_by_package(
        _get_issue_packages(tables), tables.designite_smells, tables.static_metrics
    )


def features_by_config(
    spark: SparkSession,
    source_dir: str,
    config_path: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Write the feature tables using the version style and vocabularies from a config file.

    The default config counts architectural refactorings over 60-day interval versions. Returns the issue,
    file change and refactoring counts for each package version.
    """
    config = FeatureConfig.from_file(config_path)
    interval_days = (
        config.interval_days if config.version_style == "intervals" else None
    )
    tables = open_tables(spark, source_dir, interval_days=interval_days)
    links, releases, refactorings = materialize_all(
        tables.links_with_time,
        tables.git_commit_release,
        tables.refactoring_miner.select(*COMMIT_KEY, "refactoring_type", "package"),
    )
    timed_links = links.where("time_spent IS NOT NULL")
    released_links = features.join_links_to_releases(timed_links, releases)
    churn = features.compute_java_churn(tables.change_rows)
    packages = features.issue_packages(
        released_links, tables.change_rows, tables.is_colocated
    )
    feature_tables = {
        "issue_packages": packages,
        "issue_commit_metrics": features.issue_commit_metrics(
            features.join_links_to_releases(links, releases), churn
        ),
        "issue_refactorings": features.issue_refactorings(
            timed_links, refactorings, vocabulary=config.refactorings
        ),
        "package_refactorings": features.package_refactorings(
            released_links, refactorings, config.refactorings
        ),
    }
    if config.smells:
        smells = materialize(
            features.package_smells(tables.designite_smells, config.smells)
        )
        feature_tables |= {
            "package_smells": smells,
            "issue_smells": features.sum_over_packages(packages, smells, config.smells),
        }
    vocabularies = {
        "refactoring_counts": config.refactorings,
        "smell_counts": config.smells,
    }
    warehouse = Warehouse(spark, warehouse_dir)
    run_in_parallel(
        spark,
        *(
            partial(
                warehouse.publish, name, columns.expand_count_lists(df, vocabularies)
            )
            for name, df in feature_tables.items()
        ),
    )

    package_activity = warehouse["issue_packages"].groupBy(*PACKAGE_VERSION_KEY)
    package_activity = package_activity.agg(
        F.expr("count(DISTINCT issue_key) AS n_issues"), F.expr("count(*) AS n_touches")
    )
    return package_activity.join(
        columns.pack_count_lists(warehouse["package_refactorings"], vocabularies),
        PACKAGE_VERSION_KEY,
        "full",
    ).selectExpr(
        *PACKAGE_VERSION_KEY,
        "coalesce(n_issues, 0) AS n_issues",
        "coalesce(n_touches, 0) AS n_touches",
        f"coalesce(refactoring_counts, array_repeat(0D, {len(config.refactorings)})) AS refactoring_counts",
    )


def _get_timed_links(tables: Tables) -> DataFrame:
    return tables.links_with_time.where("time_spent IS NOT NULL")


def _get_released_timed_links(tables: Tables) -> DataFrame:
    return features.join_links_to_releases(
        _get_timed_links(tables), tables.git_commit_release
    )


def _get_issue_packages(tables: Tables) -> DataFrame:
    return features.issue_packages(
        _get_released_timed_links(tables), tables.change_rows, tables.is_colocated
    )


def _widen_if_requested(counts: DataFrame, wide: bool) -> DataFrame:
    return columns.expand_count_lists(counts) if wide else counts
