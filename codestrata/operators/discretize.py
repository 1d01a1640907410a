"""Discretise a numeric column into three or five ordered classes.

A value on a bin edge falls in the lower class, and nulls stay null. If the data has too little variation to
bin, every value is labelled ``Medium``.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codestrata.frames import quoted, with_group_aggregates
from codestrata.operators.kmeans import cluster_values
from codestrata.operators.quantiles import with_quantiles
from codestrata.vocabulary import CLASS_LABELS, NEUTRAL_CLASS


def _get_class_labels(n_classes: int) -> tuple[str, ...]:
    if n_classes not in CLASS_LABELS:
        raise ValueError(
            f"the number of classes must be one of {sorted(CLASS_LABELS)}, not {n_classes!r}"
        )
    return CLASS_LABELS[n_classes]


def _assign_class(
    column: str, labels: Sequence[str], inner_edges: Sequence[str], is_degenerate: str
) -> Column:
    value = quoted(column)
    when_clauses = " ".join(
        f"WHEN {value} <= {edge} THEN '{label}'"
        for edge, label in zip(inner_edges, labels)
    )
    return F.expr(
        f"""CASE WHEN {value} IS NULL OR isnan({value}) THEN NULL WHEN {is_degenerate} THEN '{NEUTRAL_CLASS}'
        {when_clauses} ELSE '{labels[-1]}' END"""
    )


def discretize_by_frequency(
    df: DataFrame, column: str, bin_counts: Mapping[str, int], by: Sequence[str] = ()
) -> DataFrame:
    """Add roughly equal-frequency classes using exact quantiles. If two bin edges are equal, all values are ``Medium``.

    ``bin_counts`` maps each output column to its number of classes; all are computed in one pass.
    """
    labels = {name: _get_class_labels(k) for name, k in bin_counts.items()}
    fractions = sorted(
        {Fraction(i, k) for k in bin_counts.values() for i in range(k + 1)}
    )
    class_columns = {}
    for name, k in bin_counts.items():
        edges = [f"quantiles[{fractions.index(Fraction(i, k))}]" for i in range(k + 1)]
        is_degenerate = " OR ".join(
            f"{left}.lower = {right}.upper" for left, right in pairwise(edges)
        )
        class_columns[name] = _assign_class(
            column,
            labels[name],
            [f"{edge}.lower" for edge in edges[1:-1]],
            is_degenerate,
        )
    return (
        with_quantiles(df, column, fractions, by)
        .withColumns(class_columns)
        .drop("quantiles")
    )


def discretize_by_width(
    df: DataFrame, column: str, bin_counts: Mapping[str, int], by: Sequence[str] = ()
) -> DataFrame:
    """Add equal-width classes between the minimum and maximum; see :func:`discretize_by_frequency` for ``bin_counts``."""
    class_columns = {}
    for name, k in bin_counts.items():
        edges = [
            f"_span.low + {i} * (_span.high - _span.low) / {k}" for i in range(1, k)
        ]
        class_columns[name] = _assign_class(
            column, _get_class_labels(k), edges, "_span.low = _span.high"
        )
    value = f"nanvl(double({quoted(column)}), NULL)"
    range_agg = f"named_struct('low', min({value}), 'high', max({value})) AS _span"
    return (
        with_group_aggregates(df, by, range_agg)
        .withColumns(class_columns)
        .drop("_span")
    )


def discretize_by_kmeans(df: DataFrame, column: str, n_classes: int = 3) -> DataFrame:
    """Add ``class_value`` using k-means over all rows, and the cluster centroid as ``centre``. The fit runs eagerly."""
    labels = _get_class_labels(n_classes)
    clusters = cluster_values(df, column, n_classes)
    is_degenerate = len(clusters) < n_classes
    class_column = _assign_class(
        column,
        labels,
        [f"{cluster.high!r}D" for cluster in clusters[:-1]],
        str(is_degenerate),
    )
    centroid = F.lit(None).cast("double")
    for label, cluster in zip([NEUTRAL_CLASS] if is_degenerate else labels, clusters):
        centroid = F.when(F.col("class_value") == label, cluster.centre).otherwise(
            centroid
        )
    return df.withColumn("class_value", class_column).withColumn("centre", centroid)


def discretize(
    df: DataFrame,
    column: str,
    n_classes: int = 3,
    method: str = "frequency",
    by: Sequence[str] = (),
) -> DataFrame:
    """Add only the ``class_value`` column, using the ``frequency``, ``width`` or ``kmeans`` method."""
    match method:
        case "frequency":
            return discretize_by_frequency(df, column, {"class_value": n_classes}, by)
        case "width":
            return discretize_by_width(df, column, {"class_value": n_classes}, by)
        case "kmeans" if not by:
            return discretize_by_kmeans(df, column, n_classes).drop("centre")
        case "kmeans":
            raise ValueError(
                "k-means classes are fitted over all rows; filter to one group instead"
            )
    raise ValueError(
        f"unknown discretisation method {method!r}; choose from frequency, width and kmeans"
    )
