"""Correlation-based feature selection (Hall, 1999): select features correlated with the class but not each other."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log2, sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codestrata.frames import quoted
from codestrata.ml.entropy import TIE_TOLERANCE, bin_index_sql
from codestrata.runtime import materialize


@dataclass(frozen=True)
class FeatureSubset:
    """The result of feature selection.

    ``relevance`` maps each feature to its correlation with the class; omitted features have relevance 0. ``picks``
    maps the selected features, in selection order, to the subset's merit after adding each one.
    """

    relevance: dict[str, float]
    picks: dict[str, float]


def select_subset(
    wide_df: DataFrame, cut_points: dict[str, Sequence[float]]
) -> FeatureSubset:
    """Run greedy forward selection until no feature improves the merit. Ties are broken by feature name.

    Features are binned at their ``cut_points``; those without any are constant. Correlation is measured as symmetric
    uncertainty. The merit of k features is the sum of their correlations with ``class_value``, divided by
    ``sqrt(k + 2 * sum of pairwise correlations)``. A feature that duplicates a selected one is never selected.

    Pairwise correlations are computed only against selected features. Each selection takes one pass over the
    distinct binned rows, and the driver collects only per-feature aggregates.
    """
    feature_cols = sorted(cut_points)
    if not feature_cols:
        return FeatureSubset({}, {})
    bins_sql = ", ".join(
        f"int({bin_index_sql(cut_points[name]).format(quoted(name))})"
        for name in feature_cols
    )
    bin_counts_df = materialize(
        wide_df.groupBy("class_value", F.expr(f"array({bins_sql}) AS bins")).count()
    )

    relevance = dict(
        zip(
            feature_cols, _compute_symmetric_uncertainties(bin_counts_df, "class_value")
        )
    )
    redundancy, selected, relevance_sum, redundancy_sum = (
        dict.fromkeys(feature_cols, 0.0),
        {},
        0.0,
        0.0,
    )
    while redundancy:
        merits = {
            name: (relevance_sum + relevance[name])
            / sqrt(len(selected) + 1 + 2 * (redundancy_sum + added_redundancy))
            for name, added_redundancy in redundancy.items()
        }
        best_merit = max(merits.values())
        if best_merit <= max(selected.values(), default=0) + TIE_TOLERANCE:
            break
        best_feature = min(
            name
            for name, merit in merits.items()
            if merit >= best_merit - TIE_TOLERANCE
        )
        selected[best_feature] = merits[best_feature]
        relevance_sum, redundancy_sum = relevance_sum + relevance[
            best_feature
        ], redundancy_sum + redundancy.pop(best_feature)
        correlations = dict(
            zip(
                feature_cols,
                _compute_symmetric_uncertainties(
                    bin_counts_df, f"bins[{feature_cols.index(best_feature)}]"
                ),
            )
        )
        redundancy = {
            name: total + correlations[name]
            for name, total in redundancy.items()
            if correlations[name] <= 1 - TIE_TOLERANCE
        }
    return FeatureSubset(relevance, selected)


def _compute_symmetric_uncertainties(
    bin_counts_df: DataFrame, other_expr: str
) -> list[float]:
    """Compute the symmetric uncertainty between each element of ``bins`` and the SQL expression ``other_expr``."""
    joint_df = bin_counts_df.selectExpr(
        f"{other_expr} AS other", "count", "posexplode(bins) AS (position, bin)"
    )
    joint_df = joint_df.groupBy("position", "bin", "other").agg(
        F.sum("count").alias("count")
    )
    grouping_sets = [
        ("position", "bin", "other"),
        ("position", "bin"),
        ("position", "other"),
    ]
    counts_df = joint_df.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("count").alias("n"), F.grouping_id().alias("view")
    )
    entropy_stats = (
        counts_df.groupBy("position", "view")
        .agg(F.count("*"), F.sum("n"), F.expr("sum(n * log2(n))"))
        .collect()
    )
    entropies = [
        (log2(n) - sum_n_log_n / n) * (n_values > 1)
        for _, _, n_values, n, sum_n_log_n in sorted(entropy_stats)
    ]
    return [
        (
            max(2 * (h_feature + h_other - h_joint) / (h_feature + h_other), 0.0)
            if h_feature and h_other
            else 0.0
        )
        for h_joint, h_feature, h_other in zip(
            entropies[::3], entropies[1::3], entropies[2::3]
        )
    ]
