"""Deterministic one-dimensional k-means, independent of row order and partitioning.

MLlib's k-means starts from random centroids. In one dimension clusters are intervals, so the optimal split of a
fixed-size histogram can be found exactly (Wang and Song, 2011). Lloyd's iterations, each one Spark aggregation over
the distinct values, then refine the boundaries that fall inside a histogram bin.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codestrata.frames import quoted
from codestrata.runtime import materialize

_HISTOGRAM_BINS = 1024


class Cluster(NamedTuple):
    """An interval of values, described by its maximum, mean and row count."""

    high: float
    centre: float
    n_rows: int


def cluster_values(df: DataFrame, column: str, k: int) -> list[Cluster]:
    """Return ``k`` clusters in ascending order, or at most one if the column has fewer than ``k`` distinct values."""
    values = df.selectExpr(f"double({quoted(column)}) AS value").dropna()
    counts = materialize(values.groupBy("value").agg(F.expr("count(*) AS n")))
    smallest_values = [row.value for row in counts.orderBy("value").limit(k).collect()]
    if len(smallest_values) < k:
        return _summarise_intervals(counts, "true")

    # Give the smallest values their own bins, so there are at least k bins even with an extreme outlier.
    max_value = counts.agg(F.max("value")).first()[0]
    bucket_sql = f"width_bucket(value, {smallest_values[0]!r}D, {max_value!r}D, {_HISTOGRAM_BINS})"
    bins = _summarise_intervals(
        counts, f"struct(least(value, {smallest_values[-1]!r}D), {bucket_sql})"
    )

    clusters = _find_optimal_clusters(bins, k)
    seen_boundaries = set()
    while (
        boundaries := tuple(cluster.high for cluster in clusters)
    ) not in seen_boundaries:
        seen_boundaries.add(boundaries)
        midpoints = [
            (left.centre + right.centre) / 2 for left, right in pairwise(clusters)
        ]
        updated_clusters = _summarise_intervals(
            counts, " + ".join(f"int(value > {midpoint!r}D)" for midpoint in midpoints)
        )
        if len(updated_clusters) == k:
            clusters = updated_clusters
    return clusters


def _summarise_intervals(counts: DataFrame, interval_sql: str) -> list[Cluster]:
    """Collect one cluster per value of the SQL expression ``interval_sql``, which must have low cardinality."""
    summary = counts.groupBy(F.expr(interval_sql)).agg(
        F.expr("max(value) AS high"),
        F.expr("sum(value * n) / sum(n) AS centre"),
        F.expr("sum(n) AS n_rows"),
    )
    return sorted(
        Cluster(row.high, row.centre, row.n_rows) for row in summary.collect()
    )


def _find_optimal_clusters(bins: list[Cluster], k: int) -> list[Cluster]:
    """Merge adjacent bins into the ``k`` clusters that minimise squared error, using dynamic programming."""
    weights = np.array([hist_bin.n_rows for hist_bin in bins], dtype=float)
    means = np.array([hist_bin.centre for hist_bin in bins])
    prefix_counts = np.r_[0, np.cumsum(weights)]
    prefix_sums = np.r_[
        0, np.cumsum(weights * (means - np.average(means, weights=weights)))
    ]

    # Maximising the between-cluster sum of squares minimises the error; gain[i, j] is the contribution of bins[i:j].
    sizes = prefix_counts[None, :] - prefix_counts[:, None]
    gain = np.where(
        sizes > 0,
        (prefix_sums[None, :] - prefix_sums[:, None]) ** 2 / np.maximum(sizes, 1),
        -np.inf,
    )
    best_gain, backpointers = gain[0], []
    for _ in range(k - 1):
        candidate_gains = best_gain[:, None] + gain
        backpointers.append(candidate_gains.argmax(axis=0))
        best_gain = candidate_gains.max(axis=0)

    split_points = [len(bins)]
    for start_indices in reversed(backpointers):
        split_points.insert(0, int(start_indices[split_points[0]]))
    return [
        Cluster(
            bins[j - 1].high,
            float(np.average(means[i:j], weights=weights[i:j])),
            int(weights[i:j].sum()),
        )
        for i, j in pairwise([0, *split_points])
    ]
