"""End-to-end job that derives issue features from source code, for projects not analysed by external tools."""

from pyspark.sql import DataFrame, SparkSession

from codestrata.detectors import refactorings, smells
from codestrata.frames import filter_by_projects, lookup_join
from codestrata.operators import features, issues
from codestrata.plans import detecting, snapshots
from codestrata.plans.loading import get_declared_projects
from codestrata.plans.tables import DerivedTables, StoredTables
from codestrata.runtime import run_in_parallel, materialize
from codestrata.schemas import COMMIT_KEY, ISSUE_KEY, VERSION_KEY
from codestrata.sources import refactoring_reports
from codestrata.sources.exports import Exports
from codestrata.sources.warehouse import Warehouse
from codestrata.vocabulary import PACKAGE_METRICS, REFACTORING_TYPES, SMELL_TYPES


def generate_and_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    project: str | None = None,
) -> DataFrame:
    """Run static analysis on one or all declared projects, load the results, and derive issue features.

    Output staged by the built-in detectors is merged with external reports into ``static_metrics``,
    ``designite_smells`` and ``refactoring_miner``. External reports take precedence for the versions and commits
    they cover. Returns the features of each issue with logged time; the two total columns count only the labels
    that the detectors have rules for.
    """
    project_names = project and [project.lower()]
    selected_projects = get_declared_projects(Exports(spark, source_dir), project_names)
    tables = DerivedTables(spark, source_dir, project_names)
    warehouse = Warehouse(spark, warehouse_dir)
    job_kwargs = {
        "spark": spark,
        "source_dir": source_dir,
        "warehouse_dir": warehouse.path,
        "projects": project_names,
    }
    pending_versions = materialize(snapshots.get_pending_versions(tables))

    def merge_and_load(
        table_name: str,
        external_df: DataFrame,
        generated_df: DataFrame,
        external_keys: DataFrame,
    ) -> None:
        merged_df = external_df.unionByName(
            lookup_join(
                generated_df,
                external_keys.distinct(),
                external_keys.columns,
                "left_anti",
            )
        )
        warehouse.history(table_name).replace_projects(
            filter_by_projects(merged_df, selected_projects), selected_projects
        )

    def load_metrics() -> None:
        external_df = materialize(tables.static_metrics)
        merge_and_load(
            "static_metrics",
            external_df,
            snapshots.walk_versions(**job_kwargs, waiting=pending_versions),
            external_df.select(*VERSION_KEY),
        )

    def load_smells() -> None:
        external_keys = tables.exports["smell_reports"].select(*VERSION_KEY)
        generated_df = detecting.generate_smell_reports(
            **job_kwargs, waiting=pending_versions
        )
        merge_and_load(
            "designite_smells", tables.designite_smells, generated_df, external_keys
        )

    def load_refactorings() -> None:
        latest_entries = materialize(
            refactoring_reports.get_latest_entries(
                refactoring_reports.read(tables.exports)
            )
        )
        generated_df = detecting.generate_refactoring_reports(**job_kwargs)
        merge_and_load(
            "refactoring_miner",
            refactoring_reports.refactorings(latest_entries),
            generated_df,
            latest_entries.select(*COMMIT_KEY),
        )

    def build_links_and_packages() -> tuple[DataFrame, DataFrame]:
        links_with_logged_time = materialize(
            tables.links_with_time.where("time_spent <> 0")
        )
        released_links = features.join_links_to_releases(
            links_with_logged_time, tables.git_commit_release
        )
        return links_with_logged_time, materialize(
            features.issue_packages(released_links, tables.change_rows)
        )

    (links, packages), *_ = run_in_parallel(
        spark, build_links_and_packages, load_metrics, load_smells, load_refactorings
    )
    stored_tables = StoredTables(warehouse, project_names)
    package_features = features.merge_package_features(
        stored_tables.static_metrics,
        features.package_smells(stored_tables.designite_smells),
    )
    return features.join_issue_features(
        filter_by_projects(
            issues.filter_issues_with_logged_time(tables.issue_rows), selected_projects
        ).select(*ISSUE_KEY),
        features.sum_over_packages(packages, package_features),
        features.issue_refactorings(links, stored_tables.refactoring_miner),
    ).selectExpr(
        *ISSUE_KEY,
        *PACKAGE_METRICS,
        "smell_counts",
        "refactoring_counts",
        f"{_total('smell_counts', SMELL_TYPES, smells.DETECTED)} AS n_ruled_smells",
        f"{_total('refactoring_counts', REFACTORING_TYPES, refactorings.DETECTED_FEATURES)} AS n_ruled_refactorings",
    )


def _total(counts: str, vocabulary: tuple[str, ...], labels: set[str]) -> str:
    elements_sql = ", ".join(
        f"{counts}[{index}]"
        for index, label in enumerate(vocabulary)
        if label in labels
    )
    return f"bigint(aggregate(array({elements_sql}), 0D, (total, n) -> total + n))"
