"""Cumulative aggregates over groups that may be too large for a single task.

A window partitioned by project processes the whole project in one task. To avoid this skew, the caller also supplies
a *block*: any coarse, non-null expression that is non-decreasing in the sort order. Rows are windowed within their
block, and only one aggregate per block goes through a window over the whole group. Results do not depend on the
choice of block. Grouping columns must not be null.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from codestrata.runtime import materialize

_BLOCKS_PER_LOG_UNIT = 128


def magnitude_block(column: str) -> Column:
    """Return a log-scale block for a numeric sort column of unknown scale. Each block spans about 1% in value."""
    return F.expr(
        f"floor(signum({column}) * log1p(abs(double({column}))) * {_BLOCKS_PER_LOG_UNIT})"
    )


def sum_before(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[str],
) -> DataFrame:
    """Add ``sum_before``, the sum of ``value_col`` over the group's preceding rows, and the group total ``sum_all``."""
    blocked_df = df.withColumn("_block", block)
    block_key = [*keys, "_block"]
    block_offsets = (
        blocked_df.groupBy(*block_key)
        .agg(F.sum(value_col).alias("_total"))
        .select(
            *block_key,
            F.sum("_total")
            .over(_preceding_rows_window(keys, ["_block"]))
            .alias("_in_earlier_blocks"),
            F.sum("_total").over(Window.partitionBy(*keys)).alias("_in_group"),
        )
    )
    return (
        blocked_df.withColumn(
            "_in_block",
            F.sum(value_col).over(_preceding_rows_window(block_key, order_by)),
        )
        .join(block_offsets, block_key)
        .selectExpr(
            "* EXCEPT (_block, _in_block, _in_earlier_blocks, _in_group)",
            "coalesce(_in_block, 0) + coalesce(_in_earlier_blocks, 0) AS sum_before",
            "_in_group AS sum_all",
        )
    )


def max_before(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[str],
) -> DataFrame:
    """Add ``max_before``, the maximum of ``value_col`` over the group's preceding rows, or null if they have none."""
    blocked_df = df.withColumn("_block", block)
    block_key = [*keys, "_block"]
    block_max = blocked_df.groupBy(*block_key).agg(F.max(value_col).alias(value_col))
    preceding_max = block_max.select(
        *block_key,
        F.max(value_col)
        .over(_preceding_rows_window(keys, ["_block"]))
        .alias("_in_earlier_blocks"),
    )
    return (
        blocked_df.withColumn(
            "_in_block",
            F.max(value_col).over(_preceding_rows_window(block_key, order_by)),
        )
        .join(preceding_max, block_key)
        .withColumn("max_before", F.greatest("_in_block", "_in_earlier_blocks"))
        .drop("_block", "_in_block", "_in_earlier_blocks")
    )


def with_global_prefix_sum(
    df: DataFrame, count_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Compute :func:`sum_before` for an integer column over the whole DataFrame. Runs eagerly.

    A single group needs no block expression: the data is range-partitioned and each partition gets its own offset.
    """
    ranged_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    totals = dict(ranged_df.groupBy("_range").sum(count_col).collect())
    offsets = list(
        accumulate(
            (totals.get(index, 0) for index in range(max(totals, default=0) + 1)),
            initial=0,
        )
    )
    partition_prefix_sum = F.sum(count_col).over(
        _preceding_rows_window(["_range"], order_by)
    )
    return ranged_df.withColumn("_in_range", partition_prefix_sum).selectExpr(
        "* EXCEPT (_range, _in_range)",
        f"coalesce(_in_range, 0) + array({', '.join(map(str, offsets))})[_range] AS sum_before",
        f"{offsets[-1]}L AS sum_all",
    )


def with_running_totals(
    df: DataFrame,
    counts: Sequence[str],
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add an inclusive running total ``{name}_so_far`` and a group total ``{name}_in_all`` per column in ``counts``.

    The columns must be integers. Range partitions serve as blocks, which keeps them balanced regardless of the value
    distribution. Runs eagerly.
    """
    ranged_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    block_key = [*keys, "_range"]
    block_totals = ranged_df.groupBy(*block_key).agg(
        *(F.sum(name).alias(name) for name in counts)
    )
    block_offsets = block_totals.select(
        *block_key,
        *(
            F.sum(name)
            .over(_preceding_rows_window(keys, ["_range"]))
            .alias(f"_before_{name}")
            for name in counts
        ),
        *(
            F.sum(name).over(Window.partitionBy(*keys)).alias(f"{name}_in_all")
            for name in counts
        ),
    )
    running_window = (
        Window.partitionBy(*block_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        ranged_df.withColumns(
            {f"{name}_so_far": F.sum(name).over(running_window) for name in counts}
        )
        .join(block_offsets, block_key)
        .withColumns(
            {
                f"{name}_so_far": F.expr(f"{name}_so_far + coalesce(_before_{name}, 0)")
                for name in counts
            }
        )
        .drop("_range", *(f"_before_{name}" for name in counts))
    )


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
