"""Compute shingle sets, MinHash signatures and LSH band keys for batches of texts, and cluster near-duplicates."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from codestrata.llm.tasks import iter_slices
from codestrata.llm.tokens import (
    lengths_to_offsets,
    distinct,
    make_hash_family,
    hash_strings,
    hash_ngrams,
    offsets_to_parent_indices,
    take_lists,
    mix_hash64,
    split_at_whitespace,
)

SKETCH_TYPE = "struct<n_shingles: bigint, set_digest: binary, buckets: array<bigint>>"

_SHINGLES_PER_PASS = 512
_SIGNATURE_SLACK_DEVIATIONS = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    Each text is represented by its set of distinct ``shingle_words``-word shingles, hashed to 64 bits. Words are split
    on ASCII whitespace, and ASCII letters are lowercased. A shorter text yields one shingle, and a text with no words
    yields none. Two texts are near-duplicates if their Jaccard similarity is at least ``threshold``. Bands are as long
    as possible while keeping the false negative rate for a pair exactly at the threshold within ``miss_chance``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_hashes: int = 256
    miss_chance: float = 1e-4

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1 or self.n_hashes < 1:
            raise ValueError(
                "need a threshold above 0 and up to 1, and at least one word and one hash"
            )

    @property
    def band_length(self) -> int:
        """The number of MinHash values per band, all of which must match for two texts to share a bucket."""
        lengths = range(1, self.n_hashes + 1)
        valid_lengths = (
            n
            for n in lengths
            if (1 - self.threshold**n) ** (self.n_hashes // n) <= self.miss_chance
        )
        return max(valid_lengths, default=1)

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as a fraction, so rounding errors cannot reject a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator()

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return a ``SKETCH_TYPE`` struct per text: its shingle count, shingle set digest and LSH bucket per band."""
        shingle_sets = self._sets(texts)
        buckets = self._buckets(self._signatures(shingle_sets))
        fields = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "set_digest": pa.array(
                map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
            ),
            "buckets": pa.array(list(buckets.view(np.int64)), pa.list_(pa.int64())),
        }
        return pa.StructArray.from_arrays(fields.values(), fields.keys())

    def groups(
        self, texts: pa.Array, probes: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Match ``probes`` against ``targets`` and label each text with the lowest index in its connected component.

        A pair must share an LSH bucket, match on enough signature values, and then meet the threshold on exact Jaccard
        similarity. Pairs already in the same component are skipped.
        """
        shingle_sets = self._sets(texts)
        signatures = self._signatures(shingle_sets)
        buckets = self._buckets(signatures)
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        encoded = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
        shingle_ids = encoded.indices.to_numpy()
        offsets = lengths_to_offsets(sizes)
        in_probe = np.zeros(len(encoded.dictionary), bool)
        min_jaccard = self.exact_threshold
        std_dev = np.sqrt(self.n_hashes * self.threshold * (1 - self.threshold))
        min_matching_hashes = (
            self.n_hashes * self.threshold - _SIGNATURE_SLACK_DEVIATIONS * std_dev
        )

        component = np.arange(len(shingle_sets))
        for probe in probes:
            candidates = targets[component[targets] != component[probe]]
            candidates = candidates[(buckets[candidates] == buckets[probe]).any(axis=1)]
            candidates = candidates[
                (signatures[candidates] == signatures[probe]).sum(axis=1)
                >= min_matching_hashes
            ]
            targets = targets[targets != probe]
            if not len(candidates):
                continue
            probe_shingles = shingle_ids[offsets[probe] : offsets[probe + 1]]
            positions, starts = take_lists(offsets, candidates)
            in_probe[probe_shingles] = True
            intersection = np.add.reduceat(
                in_probe.take(shingle_ids.take(positions)), starts[:-1], dtype=np.int64
            )
            in_probe[probe_shingles] = False
            union = sizes[probe] + sizes[candidates] - intersection
            matches = candidates[
                intersection * min_jaccard.denominator >= union * min_jaccard.numerator
            ]
            labels_to_merge = component[np.append(matches, probe)]
            component[np.isin(component, labels_to_merge)] = labels_to_merge.min()
        return component

    def sole_holders(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the distinct shingles and, for each, the index of the only text containing it, or null if shared."""
        shingle_sets = self._sets(texts)
        shingles, first_indices, counts = np.unique(
            np.concatenate(shingle_sets), return_index=True, return_counts=True
        )
        text_indices = offsets_to_parent_indices(
            lengths_to_offsets([len(shingle_set) for shingle_set in shingle_sets])
        )[first_indices]
        return pa.array(shingles.view(np.int64)), pa.array(
            text_indices, mask=counts > 1
        )

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        shingle_sets = []
        for batch in iter_slices(texts):
            words = split_at_whitespace(pc.ascii_lower(batch))
            shingles, offsets = hash_ngrams(
                hash_strings(words.vocabulary)[words.ids],
                words.bounds,
                self.shingle_words,
            )
            shingle_sets += [
                distinct(shingles[start:stop]) for start, stop in pairwise(offsets)
            ]
        return shingle_sets

    def _signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        multipliers, increments = make_hash_family(self.n_hashes)
        signatures = np.full(
            (len(shingle_sets), self.n_hashes), np.iinfo(np.uint32).max, np.uint32
        )
        for signature, shingles in zip(signatures, shingle_sets):
            for start in range(0, len(shingles), _SHINGLES_PER_PASS):
                hashes = multipliers * shingles[
                    start : start + _SHINGLES_PER_PASS
                ].astype(np.uint32)
                hashes += increments
                np.minimum(signature, hashes.min(axis=1), out=signature)
        return signatures

    def _buckets(self, signatures: np.ndarray) -> np.ndarray:
        band_length = self.band_length
        n_bands = self.n_hashes // band_length
        position_salts = np.arange(n_bands * band_length, dtype=np.uint64) << np.uint64(
            32
        )
        return (
            mix_hash64(signatures[:, : len(position_salts)] | position_salts)
            .reshape(-1, n_bands, band_length)
            .sum(axis=2)
        )
