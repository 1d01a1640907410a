"""Supervised entropy-based discretization with a minimum description length (MDL) stopping rule (Fayyad and Irani, 1993).

Rows are aggregated once into cumulative class counts at each distinct feature value. The counts on either side of a cut
are differences of these, so each iteration splits every active interval of every feature without rescanning the dataset.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codestrata.frames import lookup_join, string_array, with_group_aggregates
from codestrata.operators.running import with_running_totals
from codestrata.operators.statistics import unpivot_columns
from codestrata.runtime import iterate_until_converged

DECIMALS = 6
TIE_TOLERANCE = 1e-9

_INTERVAL_KEY = ["position", "n_before"]


def compute_entropy_bins(
    wide_df: DataFrame, features: Sequence[str], classes: Sequence[str]
) -> DataFrame:
    """Return the ``lower_cut``, ``upper_cut`` and ``class_counts`` for each ``feature`` and ``bin_no``.

    Values are rounded to six decimals, and cut points lie midway between adjacent values. The outermost bounds are null,
    and ties go to the lowest cut point. Null values and rows whose ``class_value`` is not in ``classes`` are ignored.
    """
    count_cols = [f"n{index}" for index in range(len(classes))]
    labelled = wide_df.withColumn(
        "label", F.array_position(string_array(classes), F.col("class_value"))
    )
    value_counts = (
        unpivot_columns(labelled.where("label > 0"), features, "label")
        .where("value IS NOT NULL")
        .groupBy("position", "value")
        .agg(
            *(
                F.count_if(F.col("label") == index + 1).alias(name)
                for index, name in enumerate(count_cols)
            )
        )
        .groupBy("position", F.round("value", DECIMALS).alias("value"))
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    initial_state = with_running_totals(
        value_counts, count_cols, ["position"], ["value"]
    ).selectExpr(
        *(
            "position",
            "value",
            f"array({', '.join(f'{name}_so_far' for name in count_cols)}) AS so_far",
        ),
        *("0L AS n_before", f"array_repeat(0L, {len(count_cols)}) AS low"),
        *(
            f"array({', '.join(f'{name}_in_all' for name in count_cols)}) AS high",
            "true AS changed",
        ),
    )
    over_clause = "OVER (PARTITION BY position ORDER BY lowest)"
    return (
        iterate_until_converged(
            initial_state, lambda state: _split_intervals_once(state, len(count_cols))
        )
        .groupBy(*_INTERVAL_KEY, "low", "high")
        .agg(F.expr("min(value) AS lowest"), F.expr("max(value) AS highest"))
        .select(
            string_array(features)[F.col("position")].alias("feature"),
            F.expr(f"row_number() {over_clause} AS bin_no"),
            F.expr(f"(lag(highest) {over_clause} + lowest) / 2 AS lower_cut"),
            F.expr(f"(highest + lead(lowest) {over_clause}) / 2 AS upper_cut"),
            F.expr(
                "zip_with(high, low, (through, before) -> through - before) AS class_counts"
            ),
        )
    )


def collect_cut_points(bins: DataFrame) -> dict[str, list[float]]:
    """Collect the sorted cut points per feature from :func:`compute_entropy_bins`, omitting features with none."""
    cut_points = F.sort_array(F.collect_list("upper_cut"))
    return dict(
        bins.where("upper_cut IS NOT NULL").groupBy("feature").agg(cut_points).collect()
    )


def bin_index_sql(cut_points: Sequence[float], first_bin: int = 1) -> str:
    """Build a SQL template that finds the bin index of the value ``{0}`` by binary search."""
    if not cut_points:
        return f"{first_bin}D"
    mid = len(cut_points) // 2
    lower_sql = bin_index_sql(cut_points[:mid], first_bin)
    upper_sql = bin_index_sql(cut_points[mid + 1 :], first_bin + mid + 1)
    return f"IF(round({{0}}, {DECIMALS}) <= {cut_points[mid]!r}D, {lower_sql}, {upper_sql})"


def _split_intervals_once(state: DataFrame, n_classes: int) -> DataFrame:
    """Split each ``changed`` interval at its best cut point, if the information gain exceeds the MDL cost.

    Each row holds cumulative class counts at its value (``so_far``) and at its interval's ends (``low`` and ``high``).
    """
    left, right, parent = (
        _ClassCountsSql(
            [
                f"({end_col}[{index}] - {start_col}[{index}])"
                for index in range(n_classes)
            ]
        )
        for end_col, start_col in (
            ("so_far", "low"),
            ("high", "so_far"),
            ("high", "low"),
        )
    )
    gain = f"({parent.bits} - {left.bits} - {right.bits}) / {parent.total} AS gain"
    mdl_cost = f"""(log2({parent.total} - 1) + log2(pow(3, {parent.n_classes}) - 2)
        - {parent.code_bits} + {left.code_bits} + {right.code_bits}) / {parent.total}"""
    active_values = state.where("changed")
    accepted_cuts = (
        with_group_aggregates(
            active_values.where("so_far <> high").selectExpr("*", gain),
            _INTERVAL_KEY,
            "max(gain) AS best_gain",
        )
        .where(f"gain >= best_gain - {TIE_TOLERANCE}")
        .groupBy(*_INTERVAL_KEY)
        .agg(
            F.expr(
                f"min(struct(value, so_far, {left.total} AS n_below, gain > {mdl_cost} AS pays)) AS cut"
            )
        )
        .where("cut.pays")
    )
    updated_values = lookup_join(
        active_values, accepted_cuts, _INTERVAL_KEY, "left"
    ).selectExpr(
        *(
            "position",
            "value",
            "so_far",
            "n_before + IF(value > cut.value, cut.n_below, 0) AS n_before",
        ),
        "IF(value > cut.value, cut.so_far, low) AS low",
        "IF(value <= cut.value, cut.so_far, high) AS high",
        "cut IS NOT NULL AS changed",
    )
    return updated_values.unionByName(state.where("NOT changed"))


class _ClassCountsSql:
    """SQL expressions for the entropy statistics of a set of rows, built from its per-class count expressions."""

    def __init__(self, counts: Sequence[str]):
        self.total = f"({' + '.join(counts)})"
        self.n_classes = f"({' + '.join(f'int({count} > 0)' for count in counts)})"
        self.bits = f"({' - '.join(f'{count} * log2(greatest({count}, 1))' for count in [self.total, *counts])})"
        self.code_bits = f"({self.n_classes} * {self.bits} / {self.total})"
