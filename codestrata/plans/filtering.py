"""Apply supervised filters to the full effort dataset, writing each result as a wide table and reporting on it.

These jobs are for inspecting a filter's effect on the data. To evaluate a classifier, pass the filter name to
``train_effort_classifier`` or ``evaluate_probabilities`` instead, which fit it on the training folds only.
"""

from pyspark.sql import DataFrame, SparkSession

from codestrata.ml import entropy, filters, oversampling, subsets
from codestrata.operators import columns
from codestrata.plans.dataset import Preparation, build_effort_dataset
from codestrata.plans.tables import open_tables
from codestrata.runtime import materialize
from codestrata.schemas import ISSUE_KEY
from codestrata.sources.warehouse import Warehouse
from codestrata.vocabulary import CLASS_LABELS, FEATURES

_EFFORT_CLASSES = CLASS_LABELS[3]


def discretize_features(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Bin each feature by entropy to best separate the effort classes, and return the class counts per bin.

    The bins are written to ``feature_bins`` and the binned dataset to ``discretized_issue_dataset``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    wide_df = _build_wide_dataset(spark, source_dir)
    count_exprs = (
        f"class_counts[{index}] AS n_{name.lower()}"
        for index, name in enumerate(_EFFORT_CLASSES)
    )
    bins = entropy.compute_entropy_bins(wide_df, FEATURES, _EFFORT_CLASSES).selectExpr(
        "* EXCEPT (class_counts)", *count_exprs
    )
    bins = warehouse.publish("feature_bins", bins)
    formulas = filters.build_binning_formulas(
        FEATURES, entropy.collect_cut_points(bins)
    )
    warehouse.publish(
        "discretized_issue_dataset", filters.apply_formulas(wide_df, formulas)
    )
    return bins


def select_feature_subset(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Select features that separate the effort classes with low redundancy, and report every feature's relevance.

    ``merit`` is the subset's score after each selection. The reduced dataset is written to ``reduced_issue_dataset``.
    """
    wide_df = _build_wide_dataset(spark, source_dir)
    subset = subsets.select_subset(
        wide_df,
        entropy.collect_cut_points(
            entropy.compute_entropy_bins(wide_df, FEATURES, _EFFORT_CLASSES)
        ),
    )
    reduced_df = columns.restrict_features(wide_df, list(subset.picks))
    Warehouse(spark, warehouse_dir).publish("reduced_issue_dataset", reduced_df)
    selection_order = {name: position for position, name in enumerate(subset.picks, 1)}
    report_rows = [
        (
            name,
            subset.relevance.get(name, 0.0),
            selection_order.get(name),
            subset.picks.get(name),
        )
        for name in FEATURES
    ]
    return spark.createDataFrame(
        report_rows, "feature string, relevance double, pick_no int, merit double"
    )


def rebalance_classes(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    method: str = "width",
    n_neighbours: int = oversampling.N_NEIGHBOURS,
    seed: int = 0,
) -> DataFrame:
    """Oversample minority effort classes with synthetic rows and write the result to ``rebalanced_issue_dataset``.

    Classes use equal-width bins by default, which leaves few issues in the upper classes.
    """
    wide_df = _build_wide_dataset(spark, source_dir, Preparation(method=method))
    array_layout = {"features": FEATURES}
    balanced_df = columns.expand_count_lists(
        oversampling.oversample(wide_df, n_neighbours, seed), array_layout
    )
    stored_df = columns.pack_count_lists(
        Warehouse(spark, warehouse_dir).publish(
            "rebalanced_issue_dataset", balanced_df
        ),
        array_layout,
    )
    return stored_df.select(
        *ISSUE_KEY,
        "copy_no",
        "class_value",
        "neighbour_project",
        "neighbour_key",
        "gap",
        "features",
    )


def _build_wide_dataset(
    spark: SparkSession, source_dir: str, preparation: Preparation = Preparation()
) -> DataFrame:
    dataset = columns.expand_count_lists(
        materialize(build_effort_dataset(open_tables(spark, source_dir), preparation))
    )
    return dataset.select(*ISSUE_KEY, "class_value", *FEATURES)
