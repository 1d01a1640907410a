"""Exact quantiles and ranks that, unlike Spark's ``percentile``, avoid collecting a group's values in one task.

The quantile q of n sorted values lies at position ``q * (n - 1)``. It is returned as ``(value, lower, upper)``: the
interpolated value and the values on either side of that position. Positions use integer arithmetic, so comparisons
are free of rounding error: an input value is below the quantile if and only if it is below ``upper``, and above the
quantile if and only if it is above ``lower``. Nulls and NaNs are ignored.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from codestrata.frames import lookup_join, quoted
from codestrata.operators.running import magnitude_block, sum_before

_BINS_PER_PASS = 1024


def with_cumulative_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Given the row count ``n`` of each distinct ``value``, add the count ``below`` it and the group's ``total``."""
    cumulative_counts = sum_before(counts, "n", by, magnitude_block("value"), ["value"])
    return cumulative_counts.withColumnsRenamed(
        {"sum_before": "below", "sum_all": "total"}
    )


def compute_distribution(
    df: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct ``value`` of a numeric column with its counts, as in :func:`with_cumulative_counts`."""
    return with_cumulative_counts(
        _select_non_null_values(df, column, by)
        .groupBy(*by, "value")
        .agg(F.expr("count(*) AS n")),
        by,
    )


def compute_group_quantiles(
    df: DataFrame, column: str, fractions: Sequence[Fraction], by: Sequence[str]
) -> DataFrame:
    """Return one row per group with a ``quantiles`` array, in the order of ``fractions``."""

    def build_quantile_agg(q: Fraction) -> str:
        scaled_position = f"{q.numerator} * (total - 1)"
        lower = (
            f"max(value) FILTER (WHERE below <= {scaled_position} DIV {q.denominator})"
        )
        upper = f"max(value) FILTER (WHERE below <= ({scaled_position} + {q.denominator - 1}) DIV {q.denominator})"
        return _quantile_sql(
            lower, upper, f"max({scaled_position} % {q.denominator}) / {q.denominator}"
        )

    quantiles_expr = F.expr(
        f"array({', '.join(map(build_quantile_agg, fractions))}) AS quantiles"
    )
    return compute_distribution(df, column, by).groupBy(*by).agg(quantiles_expr)


def compute_global_quantiles(
    df: DataFrame, column: str, fractions: Sequence[Fraction]
) -> Column:
    """Return the quantiles of all rows as a constant array. This runs eagerly, so pass a materialized DataFrame.

    Uses selection rather than sorting: each pass builds a fixed-size histogram that refines the bins around the
    target positions, until each of those bins holds a single distinct value. Two passes are usually enough.
    """
    values = _select_non_null_values(df, column)
    bins = _compute_histogram(values, magnitude_block("value"))
    positions = [q * (sum(bucket.n for bucket in bins) - 1) for q in fractions]

    def find_bounding_bins(position: Fraction) -> list[Row]:
        cumulative_counts = list(accumulate(bucket.n for bucket in bins))
        return [
            bins[bisect_right(cumulative_counts, rank)]
            for rank in (math.floor(position), math.ceil(position))
            if bins
        ]

    def to_sql_literal(value) -> str:
        return f"try_cast('{value}' AS {values.dtypes[0][1]})"

    def build_split_clause(bucket: Row) -> str:
        low = to_sql_literal(bucket.low)
        high = to_sql_literal(bucket.high)
        # Giving the minimum its own bin guarantees progress even when values are indistinguishable as floats.
        bin_key = f"({low}, value = {low}, width_bucket(value, {low}, {high}, {_BINS_PER_PASS}))"
        return f"WHEN value BETWEEN {low} AND {high} THEN {bin_key}"

    while bins_to_split := {
        bucket
        for position in positions
        for bucket in find_bounding_bins(position)
        if bucket.low < bucket.high
    }:
        refined_bins = _compute_histogram(
            values,
            F.expr(f"CASE {' '.join(map(build_split_clause, bins_to_split))} END"),
        )
        bins = sorted((set(bins) - bins_to_split).union(refined_bins))

    def build_quantile_literal(position: Fraction) -> str:
        lower, upper = [bucket.low for bucket in find_bounding_bins(position)] or [
            None,
            None,
        ]
        return _quantile_sql(
            to_sql_literal(lower), to_sql_literal(upper), str(position % 1)
        )

    return F.expr(f"array({', '.join(map(build_quantile_literal, positions))})")


def with_quantiles(
    df: DataFrame, column: str, fractions: Sequence[Fraction], by: Sequence[str]
) -> DataFrame:
    """Add a ``quantiles`` array to each row, computed per group, or over all rows if ``by`` is empty."""
    if by:
        return lookup_join(
            df, compute_group_quantiles(df, column, fractions, by), by, "left"
        )
    return df.withColumn("quantiles", compute_global_quantiles(df, column, fractions))


def _select_non_null_values(
    df: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    return df.selectExpr(*by, f"{quoted(column)} AS value").dropna(subset="value")


def _quantile_sql(lower: str, upper: str, weight: str) -> str:
    value = f"{lower} + (double({upper}) - {lower}) * {weight}"
    return f"named_struct('value', {value}, 'lower', {lower}, 'upper', {upper})"


def _compute_histogram(values: DataFrame, bin_expr: Column) -> list[Row]:
    binned = values.withColumn("bin", bin_expr).where("bin IS NOT NULL").groupBy("bin")
    agg_exprs = ("min(value) AS low", "max(value) AS high", "count(*) AS n")
    return sorted(binned.agg(*map(F.expr, agg_exprs)).drop("bin").collect())
