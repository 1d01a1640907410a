"""Approximate k-nearest-neighbour self-join over vectors, calibrated to a target recall.

This is an inverted file (IVF) search with sampled points as cell centroids. Each point is assigned to its nearest
centroid and compared with the points in its nearest few cells. The number of cells to probe depends on the data, so it
is estimated first, by running an exact search for a sample of queries and checking which cells hold their neighbours.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codestrata.frames import lookup_join
from codestrata.runtime import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DISTANCE_BATCH_ROWS = 256


@dataclass(frozen=True)
class SearchConfig:
    """Search settings: cells hold about ``cell_rows`` points, and enough are probed to reach the target ``recall``.

    The driver holds at most ``max_cells`` centroids and ``n_trials`` sample queries. Oversized cells are split across
    tasks.
    """

    cell_rows: int = 2048
    max_cells: int = 2**14
    n_trials: int = 512
    recall: float = 0.98


def find_nearest_neighbours(
    points_df: DataFrame, k: int, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each ``id`` with the ids of up to ``k`` nearest other points as ``neighbours``.

    ``points_df`` must be materialized and have a unique integer ``id`` and a ``vector``. Distance is Euclidean. The
    search is exact if all points fit in one cell. The result does not depend on how the input is partitioned.
    """
    # Keep at most k + 1 duplicates of a vector: more are never needed, and would make their cell's cost quadratic.
    duplicate_rank = F.expr(
        "row_number() OVER (PARTITION BY vector ORDER BY xxhash64(id), id)"
    )
    candidates_df = materialize(
        points_df.withColumn("copy_no", duplicate_rank)
        .where(F.col("copy_no") <= k + 1)
        .drop("copy_no")
    )
    n_cells = min(ceil(candidates_df.count() / config.cell_rows), config.max_cells)
    if not n_cells:
        return points_df.select("id", F.array("id").alias("neighbours"))
    broadcast = points_df.sparkSession.sparkContext.broadcast
    centroids = broadcast(
        np.unique(
            _to_matrix(_sample_points(candidates_df, n_cells, seed=1)["vector"]), axis=0
        )
    )

    assignments_df = materialize(
        candidates_df.select("id", _nearest_cells(centroids, 1)[0].alias("cell"))
    )
    cell_sizes = np.zeros(len(centroids.value), np.int64)
    for cell, size in assignments_df.groupBy("cell").count().collect():
        cell_sizes[cell] = size
    candidates_df = candidates_df.join(assignments_df, "id")
    n_probes = _estimate_n_probes(
        _sample_points(points_df, config.n_trials, seed=2),
        candidates_df,
        centroids,
        k,
        config.recall,
    )
    probes_df = materialize(
        points_df.select(
            "id",
            F.explode(_nearest_cells(centroids, n_probes, cell_sizes, k + 1)).alias(
                "cell"
            ),
        )
    )

    def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _brute_force_knn(queries, candidates, k).drop_columns("cell")

    query_tiles, candidate_tiles = _group_into_tiles(
        points_df.join(probes_df, "id"),
        candidates_df,
        probes_df,
        assignments_df,
        config.cell_rows,
    )
    pairs_df = query_tiles.cogroup(candidate_tiles).applyInArrow(
        search_tile, "id bigint, neighbour bigint, distance double"
    )
    sorted_neighbours = F.expr(
        "sort_array(collect_list(struct(distance, neighbour))).neighbour AS neighbours"
    )
    return _keep_top_k(pairs_df, k).groupBy("id").agg(sorted_neighbours)


def _sample_points(points_df: DataFrame, size: int, seed: int) -> pa.Table:
    return points_df.orderBy(F.xxhash64(F.lit(seed), "id")).limit(size).toArrow()


def _nearest_cells(
    centroids: Broadcast,
    n_cells: int,
    cell_sizes: np.ndarray | None = None,
    min_points: int = 0,
) -> Column:
    """Return the ``n_cells`` cells nearest to ``vector``, or more until their ``cell_sizes`` total ``min_points``."""

    def nearest_cells(vectors: pa.Array) -> pa.Array:
        selected_cells = []
        for distances in _iter_squared_distances(_to_matrix(vectors), centroids.value):
            for cell_order in np.argsort(distances, kind="stable"):
                n_needed = (
                    0
                    if cell_sizes is None
                    else np.searchsorted(np.cumsum(cell_sizes[cell_order]), min_points)
                    + 1
                )
                selected_cells.append(cell_order[: max(n_cells, n_needed)].copy())
        return pa.array(selected_cells, pa.list_(pa.int64()))

    return F.arrow_udf(nearest_cells, "array<bigint>")("vector")


def _estimate_n_probes(
    queries: pa.Table,
    candidates_df: DataFrame,
    centroids: Broadcast,
    k: int,
    recall: float,
) -> int:
    """Estimate how many cells to probe per query to reach the target ``recall`` on the sampled ``queries``."""
    if len(centroids.value) == 1:
        return 1

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _brute_force_knn(queries, pa.table(batch), k).to_batches()

    ground_truth_df = _keep_top_k(
        candidates_df.mapInArrow(
            search_partition,
            "id bigint, neighbour bigint, distance double, cell bigint",
        ),
        k,
    )
    cell_orders = np.argsort(
        np.vstack(
            list(
                _iter_squared_distances(_to_matrix(queries["vector"]), centroids.value)
            )
        ),
        kind="stable",
    )
    cell_order_by_id = dict(zip(queries["id"].to_pylist(), cell_orders))
    probes_needed = [
        np.flatnonzero(cell_order_by_id[row.id] == row.cell)[0] + 1
        for row in ground_truth_df.collect()
    ]
    return int(np.quantile(probes_needed, recall, method="higher"))


def _group_into_tiles(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    probes_df: DataFrame,
    assignments_df: DataFrame,
    tile_rows: int,
) -> list:
    """Salt and group both sides so that, per cell, every query tile is cogrouped with every candidate tile.

    Each tile holds up to about ``tile_rows`` rows.
    """
    tile_counts = (
        df.groupBy("cell").agg(F.ceil(F.count("*") / tile_rows).alias(f"n_{side}"))
        for side, df in (("asking", probes_df), ("filed", assignments_df))
    )
    tile_counts_df = materialize(next(tile_counts).join(next(tile_counts), "cell"))
    return [
        lookup_join(df, tile_counts_df, ["cell"])
        .selectExpr(
            "*",
            f"pmod(xxhash64(id), n_{side}) AS {side}",
            f"explode(sequence(0L, n_{other_side} - 1)) AS {other_side}",
        )
        .drop("n_asking", "n_filed")
        .groupBy("cell", "asking", "filed")
        for df, side, other_side in (
            (queries_df, "asking", "filed"),
            (candidates_df, "filed", "asking"),
        )
    ]


def _keep_top_k(pairs_df: DataFrame, k: int) -> DataFrame:
    rank = F.expr("row_number() OVER (PARTITION BY id ORDER BY distance, neighbour)")
    return pairs_df.withColumn("rank", rank).where(F.col("rank") <= k)


def _brute_force_knn(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query ``id``'s nearest other candidates as ``neighbour``, squared ``distance`` and ``cell``."""
    queries = queries.sort_by("id")
    candidates = candidates.sort_by("id")
    n_nearest = min(k + 1, len(candidates))
    indices = [np.zeros(0, np.int64)]
    distances = [np.zeros(0)]
    if len(queries) and len(candidates):
        for batch_distances in _iter_squared_distances(
            _to_matrix(queries["vector"]), _to_matrix(candidates["vector"])
        ):
            nearest_indices = np.argpartition(batch_distances, n_nearest - 1)[
                :, :n_nearest
            ]
            indices.append(nearest_indices.ravel())
            distances.append(
                np.take_along_axis(batch_distances, nearest_indices, 1).ravel()
            )
    matches = candidates.select(["id", "cell"]).take(np.concatenate(indices))
    query_ids = np.repeat(queries["id"].to_numpy(), n_nearest)
    neighbour_ids = matches["id"].to_numpy()
    pairs = pa.table(
        {
            "id": query_ids,
            "neighbour": neighbour_ids,
            "distance": np.concatenate(distances),
            "cell": matches["cell"],
        }
    )
    return pairs.filter(query_ids != neighbour_ids)


def _iter_squared_distances(
    queries: np.ndarray, candidates: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield pairwise squared distances, batching ``queries`` to bound memory use."""
    candidate_sq_norms = np.square(candidates).sum(axis=1)
    for start in range(0, len(queries), _DISTANCE_BATCH_ROWS):
        batch = queries[start : start + _DISTANCE_BATCH_ROWS]
        yield np.square(batch).sum(axis=1)[
            :, None
        ] - 2 * batch @ candidates.T + candidate_sq_norms


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.stack(vectors.to_numpy(zero_copy_only=False))
