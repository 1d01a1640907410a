"""ROC and precision-recall curves and their exact AUC, computed with a distributed threshold sweep."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codestrata.operators.running import with_running_totals

THRESHOLD_KEY = ["target_class", "probability"]


def compute_threshold_curves(predictions: DataFrame) -> DataFrame:
    """Return one ROC and precision-recall point per ``target_class`` and distinct predicted ``probability``.

    A row is positive if its ``class_value`` equals the target. ``n_positives`` and ``n_negatives`` count rows with
    exactly that probability, and ``n_true`` and ``n_false`` those at or above it. A rate is null if its denominator is 0.
    """
    threshold_counts = predictions.groupBy(*THRESHOLD_KEY).agg(
        F.expr("count_if(class_value = target_class) AS n_positives"),
        F.expr("count_if(class_value <> target_class) AS n_negatives"),
    )
    cumulative_counts = with_running_totals(
        threshold_counts,
        ["n_positives", "n_negatives"],
        ["target_class"],
        [F.desc("probability")],
    )
    return cumulative_counts.selectExpr(
        *(
            *THRESHOLD_KEY,
            "n_positives",
            "n_negatives",
            "n_positives_so_far AS n_true",
            "n_negatives_so_far AS n_false",
        ),
        "try_divide(n_true, n_positives_in_all) AS recall",
        "try_divide(n_false, n_negatives_in_all) AS false_positive_rate",
        "try_divide(n_true, n_true + n_false) AS precision",
    )


def compute_auc(curves: DataFrame) -> DataFrame:
    """Return ``roc_area`` and ``pr_area`` per class, or nulls if the class lacks either positives or negatives.

    ``roc_area`` is the probability that a positive outranks a negative, with ties counting half. ``pr_area`` is the
    average precision.
    """
    n_pairs = "double(sum(n_positives)) * sum(n_negatives)"
    return curves.groupBy("target_class").agg(
        F.expr(
            f"try_divide(sum(n_negatives * (n_true - n_positives / 2)), {n_pairs}) AS roc_area"
        ),
        F.expr(
            f"IF({n_pairs} > 0, sum(n_positives * precision) / sum(n_positives), NULL) AS pr_area"
        ),
    )
