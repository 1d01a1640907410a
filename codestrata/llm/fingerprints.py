"""Order MinHash fingerprints (Marcais et al., 2019), whose similarity decreases as edit distance grows.

Standard MinHash treats a text as a set. Here each k-mer is tagged with its occurrence number, which captures repeats,
and each fingerprint entry hashes several minimal k-mers in text order, which captures reordered passages.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codestrata.llm.tasks import readable
from codestrata.llm.tokens import distinct, make_hash_family, mix_hash64

ENTRY_BYTES = 4

_KMERS_PER_PASS = 2048
_PADDING_CODE_POINT = 0x110000
_ROLLING_BASE = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class OrderMinHash:
    """Computes fingerprints of ``n_entries`` hashes, each over ``tuple_size`` k-mers of ``k`` code points.

    Texts are padded at both ends, so even an empty text has k-mers. Equal texts have equal fingerprints.
    """

    k: int = 8
    tuple_size: int = 2
    n_entries: int = 64

    def __post_init__(self):
        if not 0 < self.tuple_size < self.k or self.n_entries < 1:
            raise ValueError(
                "need at least one entry, and a tuple size from 1 to k - 1"
            )

    def of_columns(self, *text_cols: Column | str) -> Column:
        """Return an array with the binary fingerprint of each column's full text. Null is treated as empty.

        Fingerprints are reused for texts repeated within a row or from the previous row.
        """

        def compute_fingerprints(*columns: pa.Array) -> pa.Array:
            fingerprints, cache = [], {}
            for values in zip(*columns):
                row = [value.as_py() for value in values]
                cache = {
                    text: cache.get(text) or self.of_text(text) for text in set(row)
                }
                fingerprints.append([cache[text] for text in row])
            return pa.array(fingerprints, pa.list_(pa.binary()))

        return F.arrow_udf(compute_fingerprints, "array<binary>")(
            *map(readable, text_cols)
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the similarity of two fingerprints as the fraction of matching entries, from 0 to 1."""

        def entries_match(start: Column) -> Column:
            return F.substring(left, start, ENTRY_BYTES) == F.substring(
                right, start, ENTRY_BYTES
            )

        entry_starts = F.sequence(
            F.lit(1), F.lit(self.n_entries * ENTRY_BYTES), F.lit(ENTRY_BYTES)
        )
        return F.size(F.filter(entry_starts, entries_match)) / self.n_entries

    def of_text(self, text: str) -> bytes:
        """Compute the fingerprint of a single text."""
        kmers = self._kmers(text)
        sorted_positions = np.sort(
            self._minimal_positions(_hash_kmer_occurrences(kmers)), axis=0
        )
        entries = np.arange(self.n_entries, dtype=np.uint64) << np.uint64(32)
        for selected_kmers in kmers[sorted_positions]:
            entries = mix_hash64(entries ^ selected_kmers)
        return entries.astype(">u4").tobytes()

    def _kmers(self, text: str) -> np.ndarray:
        padding = np.full(self.k - 1, _PADDING_CODE_POINT, np.uint32)
        code_points = np.concatenate(
            [padding, np.frombuffer(text.encode("utf-32-le"), "<u4"), padding]
        )
        hashes = np.zeros(len(code_points) - self.k + 1, np.uint32)
        for offset in range(self.k):
            hashes *= _ROLLING_BASE
            hashes += code_points[offset : offset + len(hashes)]
        return hashes

    def _minimal_positions(self, items: np.ndarray) -> np.ndarray:
        """Find the positions of the ``tuple_size`` smallest items under each hash function, one column per entry.

        Items are processed in batches along with the running minima, so memory does not grow with text length.
        """
        factors, offsets = make_hash_family(self.n_entries)
        entry_indices = np.arange(self.n_entries)
        min_positions = np.empty((self.tuple_size, self.n_entries), np.int64)
        for start in range(0, len(items), _KMERS_PER_PASS):
            candidates = np.arange(start, min(start + _KMERS_PER_PASS, len(items)))
            if start:
                candidates = np.concatenate(
                    [distinct(min_positions.ravel()), candidates]
                )
            hashes = factors * items[candidates]
            hashes += offsets
            for rank_positions in min_positions:
                min_indices = hashes.argmin(axis=1)
                rank_positions[:] = candidates[min_indices]
                hashes[entry_indices, min_indices] = 0xFFFFFFFF
        return min_positions


def fingerprint_documents(
    docs: DataFrame, hasher: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add or replace the binary ``fingerprint`` column, keeping every row including duplicates.

    Null text is treated as empty, very long texts are processed in full, and empty input produces no rows.
    """
    return docs.withColumn("fingerprint", hasher.of_columns("text")[0])


def _hash_kmer_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Hash the k-mer at each position together with its number of earlier occurrences."""
    indices = np.arange(len(kmers), dtype=np.uint64)
    sorted_keys = np.sort(kmers.astype(np.uint64) << np.uint64(32) | indices)
    positions = sorted_keys & np.uint64(0xFFFFFFFF)
    sorted_keys -= positions
    group_starts = indices * np.concatenate(
        [[True], sorted_keys[1:] != sorted_keys[:-1]]
    )
    hashes = np.empty_like(kmers)
    hashes[positions.view(np.int64)] = mix_hash64(
        sorted_keys | indices - np.maximum.accumulate(group_starts)
    )
    return hashes
