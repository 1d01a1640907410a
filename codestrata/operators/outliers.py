"""Remove outliers, per group or globally. Cutoffs are exclusive, and rows with null values are dropped."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from codestrata.frames import quoted, with_group_aggregates
from codestrata.operators.quantiles import with_quantiles


def trim_near_max(rows: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Keep the rows below ``cutoff``, which is 90% of the maximum. This trims by value, not by percentile."""
    quoted_col = quoted(column)
    max_sql = f"max(nanvl(double({quoted_col}), NULL))"
    return with_group_aggregates(
        rows, by, f"{max_sql} - {max_sql} / 10 AS cutoff"
    ).where(f"{quoted_col} < cutoff")


def trim_quantile(
    rows: DataFrame,
    column: str,
    by: Sequence[str] = (),
    fraction: Fraction = Fraction(95, 100),
) -> DataFrame:
    """Keep the rows below ``cutoff``, an exact quantile that defaults to the 95th percentile."""
    return (
        with_quantiles(rows, column, [fraction], by)
        .where(f"{quoted(column)} < quantiles[0].upper")
        .selectExpr("* EXCEPT (quantiles)", "quantiles[0].value AS cutoff")
    )


METHODS = {"near_max": trim_near_max, "p95": trim_quantile}


def remove_outliers(
    rows: DataFrame,
    column: str,
    method: str | None = "near_max",
    by: Sequence[str] = (),
) -> DataFrame:
    """Apply one of :data:`METHODS` by name, preserving the input columns. If ``method`` is None, keep all rows."""
    if method is None:
        return rows
    if method not in METHODS:
        raise ValueError(
            f"unknown outlier method {method!r}; choose from {sorted(METHODS)}"
        )
    return METHODS[method](rows, column, by).drop("cutoff")
