"""Split documents into shards of nearly equal byte size using histogram sort.

Documents are ordered by a hashed key. Each round counts the exact bytes below a set of probe keys across all partitions
and narrows every splitter to the two probes around its target, until one of them is within tolerance. Only then are the
documents shuffled, exactly once. The same counts give the row offset of each splitter, so a large shard is split into
parts that separate tasks can number and write.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codestrata.frames import quoted
from codestrata.llm.documents import alias_passthrough_columns
from codestrata.runtime import materialize, get_partition_count

N_SHARDS = 24
TOLERANCE = 0.001
PART_BYTES = 256 * 2**20
ROW_OVERHEAD_BYTES = 8
MAX_PARTS = 2**16

_GROUP_BITS, _ROW_BITS = 42, 20
_KEY_UPPER_BOUND = 2 ** (_GROUP_BITS + _ROW_BITS)
_N_PROBES = 31
# A split point: its key, the cumulative bytes and rows below it, and the nearest existing keys on either side.
_SPLIT_POINT_DTYPE = np.dtype(
    [(name, np.int64) for name in ("key", "bytes", "rows", "key_before", "key_after")]
)


def shard_documents(
    docs: DataFrame,
    n_shards: int = N_SHARDS,
    group: Column | str = "text",
    tolerance: float = TOLERANCE,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add each row's ``size``, its zero-based ``shard``, and its consecutive zero-based ``slot`` within that shard.

    A row's size is the UTF-8 byte length of its text (0 for null) plus 8. Every shard boundary lies within
    ``tolerance`` times the target shard size of its ideal position, or else at the nearest row boundary. Rows are never
    split, so a very long text can leave shards empty. Rows with the same ``group`` are contiguous, and only span shards
    when neither edge of the group is within tolerance. Exact duplicate rows stay in the same shard.

    The result does not depend on the input partitioning or on ``part_bytes``, the approximate maximum one task sorts.
    Nulls are treated as regular values, existing columns with the new names are replaced, and empty input produces no
    rows.
    """
    if not 0 < n_shards <= MAX_PARTS or not 0 <= tolerance < 0.5 or part_bytes < 1:
        raise ValueError(
            f"need 1 to {MAX_PARTS} shards, a tolerance from 0 to below 0.5, and a positive part size"
        )
    docs = docs.drop("size", "shard", "slot")
    aliased_columns, restored_columns = alias_passthrough_columns(docs)
    row_hash = F.xxhash64(
        "text", F.to_json(F.struct(*map(quoted, docs.drop("text").columns)))
    )
    group_bits = F.shiftleft(
        F.shiftrightunsigned(F.xxhash64(group), 64 - _GROUP_BITS), _ROW_BITS
    )
    key = group_bits.bitwiseOR(F.shiftrightunsigned(row_hash, 64 - _ROW_BITS)).alias(
        "key"
    )
    size = F.expr(f"coalesce(octet_length(text), 0) + {ROW_OVERHEAD_BYTES}L AS size")

    boundaries = _compute_part_boundaries(
        materialize(docs.select(key, size)), n_shards, tolerance, part_bytes
    )
    slot = F.expr(
        "first_slot + row_number() OVER (PARTITION BY part ORDER BY key, row_hash) - 1 AS slot"
    )
    return (
        docs.select(*aliased_columns, key, row_hash.alias("row_hash"), size)
        .withColumn("place", _place(boundaries))
        .select("*", "place.*")
        .drop("place")
        .repartitionById(len(boundaries), "part")
        .select(*restored_columns, "size", "shard", slot)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write :func:`shard_documents` output to a new directory as ``shard=N``, with file names sorting in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _compute_part_boundaries(
    key_sizes: DataFrame, n_shards: int, tolerance: float, part_bytes: int
) -> pa.Table:
    """Return each ``part`` with its lower bound ``key``, its ``shard``, and its row offset in it (``first_slot``)."""
    total_bytes, n_rows, min_key, max_key = key_sizes.selectExpr(
        "sum(size)", "count(*)", "min(key)", "max(key)"
    ).first()
    if not n_rows:
        total_bytes, min_key, max_key = 0, 0, 0
    endpoints = np.array(
        [
            (0, 0, 0, -1, min_key),
            (_KEY_UPPER_BOUND, total_bytes, n_rows, max_key, _KEY_UPPER_BOUND),
        ],
        _SPLIT_POINT_DTYPE,
    )
    desired_parts = max(
        get_partition_count(key_sizes.sparkSession), total_bytes / part_bytes
    )
    parts_per_shard = min(ceil(desired_parts / n_shards), MAX_PARTS // n_shards)
    n_parts = n_shards * parts_per_shard

    is_shard_start = np.arange(n_parts) % parts_per_shard == 0
    targets = np.array(
        [total_bytes * part // n_parts for part in range(n_parts)], np.int64
    )
    tolerance_bytes = np.where(
        is_shard_start, tolerance * total_bytes / n_shards, total_bytes / n_parts / 4
    )
    split_points = _find_split_points(key_sizes, endpoints, targets, tolerance_bytes)

    parts = np.sort(split_points, order="key")
    shards = np.sort(split_points[is_shard_start], order="key")
    shard_ids = np.searchsorted(shards["key"], parts["key"], "right") - 1
    id_columns = {
        "part": np.arange(n_parts, dtype=np.int32),
        "shard": shard_ids.astype(np.int32),
    }
    return pa.table(
        {
            "key": parts["key"].copy(),
            **id_columns,
            "first_slot": parts["rows"] - shards["rows"][shard_ids],
        }
    )


def _find_split_points(
    key_sizes: DataFrame,
    endpoints: np.ndarray,
    targets: np.ndarray,
    tolerance_bytes: np.ndarray,
) -> np.ndarray:
    """Find a split point within ``tolerance_bytes`` of each target byte offset, or else the nearest possible one.

    Each splitter is refined using only its own probes, so it is independent of the other targets.
    """
    low, high = (np.repeat(endpoint, len(targets)) for endpoint in endpoints)
    while True:
        undershoot = targets - low["bytes"]
        overshoot = high["bytes"] - targets
        pending = np.flatnonzero(
            (np.minimum(undershoot, overshoot) > tolerance_bytes)
            & (low["key_after"] < high["key_before"])
        )
        if not len(pending):
            return np.where(undershoot <= overshoot, low, high)
        probes, probe_indices = np.unique(
            _generate_probe_keys(
                low["key_after"][pending], high["key_before"][pending]
            ),
            return_inverse=True,
        )
        histogram = _compute_cumulative_histogram(key_sizes, probes)[probe_indices]
        n_below = (histogram["bytes"] <= targets[pending, None]).sum(axis=1)
        candidates = np.column_stack([low[pending], histogram, high[pending]])
        row_indices = np.arange(len(pending))
        low[pending], high[pending] = (
            candidates[row_indices, n_below],
            candidates[row_indices, n_below + 1],
        )


def _generate_probe_keys(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Return evenly spaced keys in each range ``(first, last]``, aligned to group boundaries if it spans several."""
    shift = np.where(first >> _ROW_BITS == last >> _ROW_BITS, 0, _ROW_BITS)[:, None]
    first = first[:, None] >> shift
    last = last[:, None] >> shift
    step = (last - first + _N_PROBES) // (_N_PROBES + 1)
    return np.minimum(first + step * np.arange(1, _N_PROBES + 1), last) << shift


def _compute_cumulative_histogram(
    key_sizes: DataFrame, probes: np.ndarray
) -> np.ndarray:
    """Compute the exact split point at each of the sorted probes. The driver collects at most one row per bin."""
    broadcast_probes = key_sizes.sparkSession.sparkContext.broadcast(probes)
    aggregations = [("size", "sum"), ("size", "count"), ("key", "max"), ("key", "min")]

    def aggregate_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bin_ids = pa.array(
                np.searchsorted(
                    broadcast_probes.value, batch["key"].to_numpy(), "right"
                )
            )
            binned = pa.table(batch.append_column("bin", bin_ids))
            yield from binned.group_by("bin", use_threads=False).aggregate(
                aggregations
            ).to_batches()

    partial_stats = key_sizes.mapInArrow(
        aggregate_bins,
        "bin long, size_sum long, size_count long, key_max long, key_min long",
    )
    bin_stats = partial_stats.groupBy("bin").agg(
        F.sum("size_sum"), F.sum("size_count"), F.max("key_max"), F.min("key_min")
    )
    nonempty_bins, *stat_columns = (
        column.to_numpy() for column in bin_stats.toArrow().columns
    )
    broadcast_probes.destroy()

    bins = np.tile(np.array([[0], [0], [-1], [_KEY_UPPER_BOUND]]), len(probes) + 1)
    bins[:, nonempty_bins] = stat_columns
    split_points = np.empty(len(probes), _SPLIT_POINT_DTYPE)
    split_points["key"], split_points["bytes"], split_points["rows"] = (
        probes,
        np.cumsum(bins[0, :-1]),
        np.cumsum(bins[1, :-1]),
    )
    split_points["key_before"] = np.maximum.accumulate(bins[2, :-1])
    split_points["key_after"] = np.minimum.accumulate(bins[3, :0:-1])[::-1]
    return split_points


def _place(boundaries: pa.Table) -> Column:
    """Look up the ``part``, ``shard`` and ``first_slot`` for each row's ``key``."""
    keys = boundaries["key"].to_numpy()
    assignments = boundaries.drop_columns("key").to_struct_array().combine_chunks()

    def lookup_part(key: pa.Array) -> pa.Array:
        return assignments.take(np.searchsorted(keys, key.to_numpy(), "right") - 1)

    return F.arrow_udf(
        lookup_part, "struct<part: int, shard: int, first_slot: bigint>"
    )("key")
