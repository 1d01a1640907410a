"""Statistics over many numeric columns at once.

The columns are unpivoted into ``(position, value)`` rows, so one small aggregation covers all of them instead of
a query plan with several expressions per column.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from codestrata.frames import quoted, string_array
from codestrata.operators.running import (
    magnitude_block,
    with_global_prefix_sum,
    sum_before,
)

# A value's average rank minus the mean of all ranks.
_CENTRED_RANK = "(sum_before + (n - sum_all) / 2)"


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Return one row per input row and column, with the column's ``position`` in ``columns`` and its ``value``."""
    values_sql = ", ".join(f"double({quoted(name)})" for name in columns)
    return df.selectExpr(
        *passthrough_cols,
        f"posexplode(CAST(array({values_sql}) AS array<double>)) AS (position, value)",
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> dict[str, Row]:
    """Return the ``low``, ``high``, ``mean`` and ``deviation`` of each non-constant column, in ``columns`` order."""
    agg_exprs = (
        "min(value) AS low",
        "max(value) AS high",
        "avg(value) AS mean",
        "stddev(value) AS deviation",
    )
    stats_df = (
        unpivot_columns(df, columns)
        .groupBy("position")
        .agg(*map(F.expr, agg_exprs))
        .where("low < high")
    )
    return {columns[row.position]: row for row in sorted(stats_df.collect())}


def with_column_names(
    stats_df: DataFrame, columns: Sequence[str], output_col: str = "feature"
) -> DataFrame:
    """Add the column name for each ``position``. Columns without statistics get a row of nulls."""
    single_row_df = stats_df.sparkSession.range(1, numPartitions=1)
    names_df = single_row_df.select(
        F.posexplode(string_array(columns)).alias("position", output_col)
    )
    return names_df.join(stats_df, "position", "left")


def rank_by_anova(df: DataFrame, features: Sequence[str], label_col: str) -> DataFrame:
    """Rank features by their one-way ANOVA ``f_score`` across the classes in ``label_col``.

    The score is null with fewer than two classes, or if the feature is constant within every class. Scores are
    compared at six decimals, so that floating-point error does not break ties between features.
    """
    feature_window = Window.partitionBy("position")
    class_stats = (
        unpivot_columns(df, features, label_col)
        .groupBy("position", label_col)
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(value) AS mean"),
            F.expr("var_pop(value) AS variance"),
            F.expr("min(value) < max(value) AS varies"),
        )
        .withColumn(
            "overall",
            F.sum(F.expr("n * mean")).over(feature_window)
            / F.sum("n").over(feature_window),
        )
    )
    ms_between = "sum(n * pow(mean - overall, 2)) / (count(*) - 1)"
    ms_within = "sum(n * variance) / (sum(n) - count(*))"
    scores = class_stats.groupBy("position").agg(
        F.expr(
            f"IF(count(*) > 1 AND bool_or(varies), try_divide({ms_between}, {ms_within}), NULL) AS f_score"
        )
    )
    sort_struct = "struct(f_score IS NULL AS unscored, -round(f_score, 6) AS weakness, feature, f_score)"
    return (
        with_column_names(scores, features)
        .selectExpr(
            f"posexplode(sort_array(collect_list({sort_struct}))) AS (n_ahead, entry)"
        )
        .selectExpr("entry.feature", "entry.f_score", "n_ahead + 1 AS feature_rank")
    )


def compute_correlations(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Compute each feature's ``pearson`` and ``spearman`` correlation with ``target``; null if either is constant.

    For ranking, feature values are rounded to six decimals and ties get their average rank. Rows are grouped by value
    before ranking, so the many zeros of a sparse feature collapse into one row and feature ranks need no join back.
    """
    both_vary = f"min(value) < max(value) AND min({target}) < max({target})"
    pearson_sql = f"try_divide(covar_pop(value, {target}), stddev_pop(value) * stddev_pop({target}))"
    by_feature = unpivot_columns(df, features, target).groupBy("position")
    pearson_df = by_feature.agg(
        F.expr(f"IF({both_vary}, {pearson_sql}, NULL) AS pearson")
    )

    target_counts = with_global_prefix_sum(
        df.groupBy(target).agg(F.expr("count(*) AS n")), "n", [target]
    )
    target_ranks = target_counts.selectExpr(target, f"{_CENTRED_RANK} AS target_rank")
    value_stats = (
        unpivot_columns(df.join(target_ranks, target), features, "target_rank")
        .withColumn("value", F.expr("IF(value = rint(value), value, round(value, 6))"))
        .groupBy("position", "value")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sum(target_rank) AS target_ranks"),
            F.expr("sum(target_rank * target_rank) AS target_squares"),
        )
    )
    denominator = f"sqrt(sum(n * pow({_CENTRED_RANK}, 2)) * sum(target_squares))"
    spearman_df = (
        sum_before(value_stats, "n", ["position"], magnitude_block("value"), ["value"])
        .groupBy("position")
        .agg(
            F.expr(
                f"try_divide(sum({_CENTRED_RANK} * target_ranks), {denominator}) AS spearman"
            )
        )
    )
    return with_column_names(pearson_df.join(spearman_df, "position"), features).drop(
        "position"
    )


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 2000,
) -> DataFrame:
    """Compute an ``estimate`` per ``metric`` and ``percent`` in one pass, with a rank error of at most 1 / accuracy."""
    percentiles_sql = (
        f"array({', '.join(f'{percentile:d}' for percentile in percentiles)})"
    )
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        unpivot_columns(df, columns)
        .groupBy("position")
        .agg(F.expr("count(*) AS n_values"), estimates.alias("estimates"))
        .withColumn("metric", F.get(string_array(columns), "position"))
        .selectExpr("*", "posexplode(estimates) AS (index, estimate)")
        .selectExpr(
            "metric", f"{percentiles_sql}[index] AS percent", "n_values", "estimate"
        )
    )
