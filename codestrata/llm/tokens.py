"""Vectorized tokenization and n-gram hashing for batches of texts, with no Python loop over the tokens."""

from collections.abc import Iterable
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import xxhash

from codestrata.llm.documents import WHITESPACE

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every input bit affects every output bit."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def make_hash_family(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return column vectors ``a`` (odd) and ``b`` for fixed universal hash functions ``a * x + b`` modulo 2**32."""
    coefficients = (
        mix_hash64(np.arange(1, 2 * size + 1, dtype=np.uint64))
        .astype(np.uint32)
        .reshape(2, size, 1)
    )
    return coefficients[0] | np.uint32(1), coefficients[1]


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def take_lists(
    offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the element positions of the lists at ``indices``, and the offsets of those lists in the result."""
    lengths = offsets[indices + 1] - offsets[indices]
    new_offsets = lengths_to_offsets(lengths)
    return (
        np.arange(new_offsets[-1])
        + np.repeat(offsets[indices] - new_offsets[:-1], lengths),
        new_offsets,
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is several times faster than ``np.unique``."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two arrays of integers below 2**31."""
    pairs = distinct(left << 32 | right)
    return pairs >> 32, pairs & 0xFFFFFFFF


def hash_ngrams(
    values: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes of each list of 64-bit values, and their offsets. A shorter list is one n-gram."""
    lengths = np.diff(offsets)
    remaining = np.repeat(offsets[1:], lengths) - np.arange(len(values))
    hashes = values + np.uint64(n)
    for step in range(1, n):
        hashes = mix_hash64(hashes)
        hashes[:-step] += np.where(
            remaining[:-step] > step, values[step:], np.uint64(0)
        )
    is_complete = remaining >= np.repeat(np.minimum(lengths, n), lengths)
    return mix_hash64(hashes[is_complete]), lengths_to_offsets(
        np.maximum(lengths - n + 1, lengths > 0)
    )


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts, and their offsets."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_bytes_list(strings: pa.Array) -> list[bytes]:
    """Return each string as UTF-8 bytes. Converting via NumPy avoids creating an Arrow scalar per value."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, to_bytes_list(strings)), np.uint64)


@dataclass(frozen=True)
class TokenizedBatch:
    """Dictionary-encoded tokens. The tokens of text ``i`` are ``vocabulary[ids[bounds[i] : bounds[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Splitter:
    """Splits texts between byte pairs flagged in ``cuts``, and drops tokens whose first byte is in ``dropped``."""

    cuts: np.ndarray
    dropped: np.ndarray

    def __call__(self, texts: pa.Array) -> TokenizedBatch:
        data, text_offsets = to_utf8_buffer(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.cuts[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        is_token = ~self.dropped[data[offsets[:-1]]]
        encoded = segments.filter(pa.array(is_token)).dictionary_encode()
        return TokenizedBatch(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(offsets[:-1][is_token], text_offsets),
        )


def _splitter(separators: str, retained_separators: str = "") -> Splitter:
    byte_classes = np.zeros(256, np.int8)
    byte_classes[list(separators.encode())] = 1
    byte_classes[list(retained_separators.encode())] = 2
    return Splitter(byte_classes[:, None] != byte_classes, byte_classes == 1)


split_at_whitespace = _splitter(WHITESPACE)
split_words = _splitter(WHITESPACE + punctuation)
split_words_and_punctuation = _splitter(WHITESPACE, punctuation)
