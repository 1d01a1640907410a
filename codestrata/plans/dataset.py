"""Build and preprocess the effort dataset: 124 features per issue, with time spent as the target."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codestrata.frames import ProjectFilter, lookup_join, union_all
from codestrata.ml import filters
from codestrata.operators import columns, features, inventory, issues, statistics
from codestrata.operators.changes import filter_java_changes
from codestrata.operators.discretize import discretize
from codestrata.operators.outliers import remove_outliers
from codestrata.plans.tables import Tables, open_tables
from codestrata.runtime import run_in_parallel, materialize, materialize_all
from codestrata.schemas import CHANGE_KEY, COMMIT_KEY, ISSUE_KEY
from codestrata.sources.warehouse import Warehouse
from codestrata.vocabulary import (
    ARCHITECTURAL_REFACTORINGS,
    CLASS_LABELS,
    FEATURES,
    SELECTED_FEATURES,
)

_TARGET_COLUMNS = [*ISSUE_KEY, "time_spent", "class_value"]

OUTLIER_MODES = {"none": None, "near_max": "near_max", "p95": "p95"}
DISCRETISERS = ("frequency", "width", "kmeans")


@dataclass(frozen=True)
class Preparation:
    """Settings for converting time spent to a class label: outlier mode, discretization method and class count."""

    outliers: str = "p95"
    method: str = "frequency"
    n_classes: int = 3

    def __post_init__(self):
        for choice, valid_choices in zip(
            vars(self).values(), (OUTLIER_MODES, DISCRETISERS, CLASS_LABELS)
        ):
            if choice not in valid_choices:
                raise ValueError(
                    f"unknown choice {choice!r}; choose from {', '.join(map(str, valid_choices))}"
                )

    @property
    def label(self) -> str:
        """The three settings as a dot-separated string, such as ``p95.frequency.3``."""
        return f"{self.outliers}.{self.method}.{self.n_classes}"

    @classmethod
    def from_label(cls, label: str) -> "Preparation":
        """Parse the settings from a string that starts with a :attr:`label`."""
        outliers, method, n_classes, *_ = label.split(".")
        return cls(outliers, method, int(n_classes))


def issue_dataset(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    projects: ProjectFilter = None,
) -> DataFrame:
    """Build the effort dataset and write it as a wide table.

    The dataset contains issues with logged time and at least one refactoring. Issues at or above the 95th
    percentile of time spent are dropped, and the rest are binned into three classes of roughly equal frequency.
    """
    wide_df = columns.expand_count_lists(
        build_effort_dataset(open_tables(spark, source_dir, projects))
    )
    return columns.pack_count_lists(
        Warehouse(spark, warehouse_dir).publish("issue_dataset", wide_df)
    )


def prepare_datasets(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    outlier_modes: Sequence[str] = tuple(OUTLIER_MODES),
    methods: Sequence[str] = DISCRETISERS,
    class_counts: Sequence[int] = tuple(CLASS_LABELS),
) -> DataFrame:
    """Assign effort classes for every combination of outlier mode, discretization method and class count.

    Features are computed once and written with the classes to ``prepared_datasets``, but are not returned.
    """
    outlier_modes, methods, class_counts = map(
        dict.fromkeys, (outlier_modes, methods, class_counts)
    )
    if not [
        Preparation(*settings)
        for settings in product(outlier_modes, methods, class_counts)
    ]:
        raise ValueError(
            "choose at least one outlier mode, discretiser and class count"
        )
    issues_df = materialize(
        build_refactored_issues(open_tables(spark, source_dir)).where("time_spent <> 0")
    )
    times_df = issues_df.select(*ISSUE_KEY, "time_spent")

    def add_class_columns(df: DataFrame, mode: str, n_classes: int) -> DataFrame:
        for method in methods:
            labeled_df = discretize(df, "time_spent", n_classes, method)
            df = materialize(
                labeled_df.withColumnRenamed("class_value", f"class_{method}")
            )
        return df.select(
            F.lit(mode).alias("outlier_mode"), F.lit(n_classes).alias("n_classes"), "*"
        )

    def prepare_for_outlier_mode(mode: str) -> DataFrame:
        trimmed_df = materialize(
            remove_outliers(times_df, "time_spent", OUTLIER_MODES[mode])
        )
        return union_all(
            run_in_parallel(
                spark,
                *(
                    partial(add_class_columns, trimmed_df, mode, n_classes)
                    for n_classes in class_counts
                ),
            )
        )

    prepared_df = union_all(
        run_in_parallel(
            spark, *(partial(prepare_for_outlier_mode, mode) for mode in outlier_modes)
        )
    )
    wide_df = columns.expand_count_lists(
        prepared_df.join(issues_df.drop("time_spent"), ISSUE_KEY)
    )
    return (
        Warehouse(spark, warehouse_dir)
        .publish("prepared_datasets", wide_df)
        .select(*prepared_df.columns)
    )


def architectural_features(
    spark: SparkSession, source_dir: str, mode: str = "keep"
) -> DataFrame:
    """Return the effort dataset with only the architectural refactoring features, or without them in ``drop`` mode."""
    tables = open_tables(spark, source_dir)
    # "keep" mode only needs refactoring counts, so skip versions, changes, metrics and smells.
    dataset = (
        assign_effort_classes(
            _count_issue_refactorings(tables, _get_links_with_logged_time(tables))
        )
        if mode == "keep"
        else build_effort_dataset(tables)
    )
    return columns.restrict_features(
        columns.expand_count_lists(dataset), ARCHITECTURAL_REFACTORINGS, mode
    )


def selected_features(
    spark: SparkSession, source_dir: str, wide: bool = False
) -> DataFrame:
    """Return the effort dataset restricted to the 66 preselected features."""
    dataset = build_effort_dataset(open_tables(spark, source_dir))
    selected_df = columns.restrict_features(
        columns.expand_count_lists(dataset), SELECTED_FEATURES
    )
    return selected_df if wide else columns.pack_count_lists(selected_df)


def scale_features(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    filter_name: str = "min_max",
    options: dict | None = None,
) -> DataFrame:
    """Apply a named preprocessing filter to the effort dataset. The default is min-max scaling to [0, 1]."""
    apply_filter = filters.create_filter(filter_name, options)
    dataset = columns.expand_count_lists(
        materialize(build_effort_dataset(open_tables(spark, source_dir)))
    ).drop("time_spent")
    filtered_df = Warehouse(spark, warehouse_dir).publish(
        "filtered_issue_dataset", apply_filter(dataset)
    )
    return columns.pack_count_lists(filtered_df).withColumnsRenamed(
        {"refactoring_counts": "scaled_refactorings", "smell_counts": "scaled_smells"}
    )


def rank_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank features by how well they separate the effort classes, using ANOVA."""
    dataset = columns.expand_count_lists(
        build_effort_dataset(open_tables(spark, source_dir))
    )
    return statistics.rank_by_anova(dataset, FEATURES, "class_value")


def feature_effort_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the linear and rank correlation of each feature with time spent."""
    dataset = materialize(build_effort_dataset(open_tables(spark, source_dir)))
    return statistics.compute_correlations(
        columns.expand_count_lists(dataset), FEATURES, "time_spent"
    )


def dataset_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, per project, the commits that reference issues and the issues that pass each dataset filter."""
    tables = open_tables(spark, source_dir)
    refactoring_commits = tables.refactoring_miner.selectExpr(
        *COMMIT_KEY, "true AS refactors"
    ).distinct()
    links = materialize(
        tables.links_with_time.join(refactoring_commits, COMMIT_KEY, "left")
    )
    refactored_issues = materialize(
        issues.filter_issues_with_logged_time(links.where("refactors"))
    )
    return inventory.pivot_row_counts(
        {
            "n_commits": tables.git_commits,
            "n_linked_commits": links.select(*COMMIT_KEY).distinct(),
            "n_issues": tables.jira_issues,
            "n_timed": issues.filter_issues_with_logged_time(tables.issue_rows),
            "n_linked": issues.filter_issues_with_logged_time(links),
            "n_refactored": refactored_issues,
            "n_kept": remove_outliers(refactored_issues, "time_spent", "p95"),
        }
    )


def build_effort_dataset(
    tables: Tables, preparation: Preparation = Preparation()
) -> DataFrame:
    """Build the rows of :func:`issue_dataset`, with counts as array columns."""
    return _with_all_features(
        tables,
        _get_links_with_logged_time(tables),
        lambda df: assign_effort_classes(df, preparation),
    )


def build_refactored_issues(tables: Tables) -> DataFrame:
    """Return ``time_spent`` and all features for every issue with a refactoring, whether or not time was logged."""
    return _with_all_features(tables, tables.links_with_time, lambda df: df)


def assign_effort_classes(
    issues_df: DataFrame, preparation: Preparation = Preparation()
) -> DataFrame:
    """Remove ``time_spent`` outliers, computed across all projects, and add ``class_value`` after that column."""
    trimmed_df = remove_outliers(
        issues_df, "time_spent", OUTLIER_MODES[preparation.outliers]
    )
    labeled_df = discretize(
        trimmed_df, "time_spent", preparation.n_classes, preparation.method
    )
    return labeled_df.select(
        *_TARGET_COLUMNS,
        *(name for name in issues_df.columns if name not in _TARGET_COLUMNS),
    )


def _get_links_with_logged_time(tables: Tables) -> DataFrame:
    return tables.links_with_time.where("time_spent <> 0")


def _count_issue_refactorings(tables: Tables, links: DataFrame) -> DataFrame:
    return materialize(
        features.issue_refactorings(links, tables.refactoring_miner, "time_spent")
    )


def _with_all_features(
    tables: Tables, links: DataFrame, choose: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``choose`` to the issues that have refactorings, then join the remaining features.

    Issues are filtered first, so only their commits and files are aggregated and mapped to packages.
    """

    def build_issue_inputs() -> tuple[DataFrame, DataFrame, DataFrame]:
        all_links, refactorings = materialize_all(
            links, tables.refactoring_miner.select(*COMMIT_KEY, "refactoring_type")
        )
        selected_issues = choose(
            materialize(
                features.issue_refactorings(all_links, refactorings, "time_spent")
            )
        )
        selected_links = all_links.join(selected_issues, ISSUE_KEY, "left_semi")
        released_links = materialize(
            features.join_links_to_releases(selected_links, tables.git_commit_release)
        )
        return (
            selected_issues,
            released_links,
            _get_linked_changes(tables, released_links),
        )

    def build_package_features() -> DataFrame:
        smells = features.package_smells(tables.designite_smells)
        return materialize(
            features.merge_package_features(tables.static_metrics, smells)
        )

    (selected_issues, released_links, changes), package_features = run_in_parallel(
        links.sparkSession, build_issue_inputs, build_package_features
    )
    return features.join_issue_features(
        selected_issues,
        features.issue_commit_metrics(
            released_links, features.compute_java_churn(changes)
        ),
        features.sum_over_packages(
            features.issue_packages(released_links, changes, tables.is_colocated),
            package_features,
        ),
    )


def _get_linked_changes(tables: Tables, links: DataFrame) -> DataFrame:
    """Return the linked commits' Java changes without diffs. Changes already bucketed by commit are returned as is."""
    if tables.is_colocated:
        return tables.change_rows
    changes = filter_java_changes(tables.change_rows).select(
        *CHANGE_KEY, "old_path", "new_path", "lines_added", "lines_removed"
    )
    # Avoid a semi-join: Spark would push it below the line-count projection and shuffle the diffs.
    return materialize(
        lookup_join(changes, links.select(*COMMIT_KEY).distinct(), COMMIT_KEY)
    )
