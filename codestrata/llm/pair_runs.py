"""Sorted, zstd-compressed runs of id pairs, and their k-way merge.

A *pair* stores an A id in its high bits and a B id in its low bits, so sorted pairs are in A-major order. A run is a
stream of frames that are decompressed one at a time.
"""

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

ID_BITS = 20
TEXT_BITS = 16
MAX_RADIX_BITS = 63 - 2 * ID_BITS - TEXT_BITS

_PAIRS_PER_FRAME = 2**11
_PAIRS_PER_FLUSH = 2**18


def spill(links: pa.RecordBatch, radix_bits: int) -> Iterator[tuple[int, bytes, bytes]]:
    """Aggregate links into one sorted record per pair and text, radix-partitioned by the low bits of the A id.

    Yields each bucket's index, a run of its pairs with their text counts, and a run of *postings*: the texts
    containing each pair, in pair order, with their link counts.
    """
    a_id, b_id, weight, text = (
        links[name].to_numpy() for name in ("a_id", "b_id", "weight", "text")
    )
    if max(a_id.max(initial=0), b_id.max(initial=0)) >> ID_BITS:
        raise ValueError(f"token ids must be below {2**ID_BITS}")
    keys = (
        ((a_id & _mask(radix_bits)) << ID_BITS | a_id).astype(np.int64) << ID_BITS
        | b_id
    ) << TEXT_BITS | text
    unique_keys, n_links = np.unique(keys, return_counts=True)
    weighted_rows = np.flatnonzero(weight > 1)
    np.add.at(
        n_links,
        np.searchsorted(unique_keys, keys[weighted_rows]),
        weight[weighted_rows] - 1,
    )

    splits = np.searchsorted(
        unique_keys, np.arange(1, 2**radix_bits) << (2 * ID_BITS + TEXT_BITS)
    )
    for bucket, (bucket_keys, link_counts) in enumerate(
        zip(np.split(unique_keys, splits), np.split(n_links, splits))
    ):
        if len(bucket_keys):
            pairs = bucket_keys >> TEXT_BITS & _mask(2 * ID_BITS)
            starts = _find_run_starts(pairs)
            # Delta-encode the text indices, with uint16 wraparound: deltas compress far better than raw values.
            deltas = np.diff(bucket_keys.astype(np.uint16), prepend=np.uint16(0))
            yield bucket, build_pair_run(
                [(pairs[starts], np.diff(starts, append=len(bucket_keys)))]
            ), pack_columns(deltas, link_counts)


def pack_columns(*columns: np.ndarray) -> bytes:
    """Serialise equal-length, non-negative integer columns as a single-frame run, each in its narrowest dtype."""
    return _serialize_frames(
        [
            [
                column.astype(np.min_scalar_type(column.max(initial=0)))
                for column in columns
            ]
        ]
    )


def unpack_columns(run: bytes) -> list[np.ndarray]:
    """Deserialise the output of :func:`pack_columns` into int64 columns."""
    return [column.astype(np.int64) for column in next(_deserialize_frames(run))]


def build_pair_run(chunks: Iterable[tuple[np.ndarray, ...]]) -> bytes:
    """Build a run from ascending chunks, each holding sorted pairs and extra columns. Requires at least one pair."""

    def iter_frames() -> Iterator[list[np.ndarray]]:
        for chunk in chunks:
            for start in range(0, len(chunk[0]), _PAIRS_PER_FRAME):
                pairs, *extra_columns = (
                    column[start : start + _PAIRS_PER_FRAME] for column in chunk
                )
                yield [np.diff(pairs, prepend=0), *extra_columns]

    return _serialize_frames(iter_frames())


def pair_frames(run: bytes) -> Iterator[list[np.ndarray]]:
    """Iterate over the decoded frames of a run created by :func:`build_pair_run`."""
    return (
        [np.cumsum(deltas), *extra_columns]
        for deltas, *extra_columns in _deserialize_frames(run)
    )


def whole(run: bytes) -> list[np.ndarray]:
    """Read an entire run created by :func:`build_pair_run` into one array per column."""
    return [np.concatenate(column) for column in zip(*pair_frames(run))]


def merge(
    runs: Iterable[bytes], pairs_per_flush: int = _PAIRS_PER_FLUSH
) -> Iterator[tuple[np.ndarray, ...]]:
    """Merge runs into ascending chunks of pairs, summed counts, and flags marking each A id's maximum count.

    A heap yields frames ordered by their first pair. No later frame can contain an A id below the next frame's first,
    so the counts and maxima of smaller ids are final and can be flushed from the buffer.
    """
    pending, n_pending = [], 0
    for pairs, counts, *_ in heapq.merge(
        *map(pair_frames, runs), key=lambda frame: frame[0][0]
    ):
        if n_pending >= pairs_per_flush:
            merged_pairs, totals = _sum_pair_counts(pending)
            n_final = np.searchsorted(merged_pairs, pairs[0] & ~_mask(ID_BITS))
            if n_final:
                yield _flag_max_counts(merged_pairs[:n_final], totals[:n_final])
            pending = [(merged_pairs[n_final:], totals[n_final:])]
            n_pending = 0
        pending.append((pairs, counts))
        n_pending += len(pairs)
    yield _flag_max_counts(*_sum_pair_counts(pending))


def compute_text_contributions(
    totals: list[np.ndarray], pairs_run: bytes, postings_run: bytes
) -> bytes:
    """Return two packed columns with one row per text of a spilled run.

    The first counts the text's links whose pair has the maximum count for its A id. The second sums the total pair
    counts over the text's links.
    """
    all_pairs, counts, is_max = totals
    pairs, n_texts = whole(pairs_run)
    deltas, n_links = unpack_columns(postings_run)
    text_indices = np.cumsum(deltas) & _mask(TEXT_BITS)
    pair_indices = np.searchsorted(all_pairs, pairs)
    sums = np.zeros((2, text_indices.max() + 1), np.int64)
    for text_sums, pair_values in zip(sums, (is_max, counts)):
        np.add.at(
            text_sums,
            text_indices,
            n_links * np.repeat(pair_values[pair_indices], n_texts),
        )
    return pack_columns(*sums)


def sides(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack pairs into their A ids and B ids."""
    return (pairs >> ID_BITS).astype(np.int32), (pairs & _mask(ID_BITS)).astype(
        np.int32
    )


def _mask(bits: int) -> int:
    return (1 << bits) - 1


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_values, prepend=-1))


def _sum_pair_counts(
    frames: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    pairs, counts = map(np.concatenate, zip(*frames))
    order = np.argsort(pairs, kind="stable")
    starts = _find_run_starts(pairs[order])
    return pairs[order[starts]], np.add.reduceat(counts[order], starts)


def _flag_max_counts(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    starts = _find_run_starts(pairs >> ID_BITS)
    max_counts = np.repeat(
        np.maximum.reduceat(counts, starts), np.diff(starts, append=len(pairs))
    )
    return pairs, counts, counts == max_counts


def _serialize_frames(frames: Iterable[list[np.ndarray]]) -> bytes:
    batches = (pa.record_batch(frame, names=[""] * len(frame)) for frame in frames)
    first_batch = next(batches)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, first_batch.schema, options=options) as writer:
        writer.write_batch(first_batch)
        for batch in batches:
            writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_frames(run: bytes) -> Iterator[list[np.ndarray]]:
    for batch in pa.ipc.open_stream(
        run, options=pa.ipc.IpcReadOptions(use_threads=False)
    ):
        yield [column.to_numpy(zero_copy_only=False) for column in batch.columns]
