"""Test Order MinHash against the brute-force probability that two texts select the same ordered k-mers."""

from collections import Counter
from functools import reduce
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from codestrata.llm import fingerprints
from codestrata.llm.fingerprints import OrderMinHash, fingerprint_documents
from codestrata.llm.tokens import make_hash_family, mix_hash64
from tests.building import make_df, rows
from tests.llm.corpus import documents, make_text


def likeness(hasher: OrderMinHash, left: str, right: str) -> float:
    left_signature, right_signature = (
        np.frombuffer(hasher.of_text(text), np.uint32) for text in (left, right)
    )
    return (left_signature == right_signature).mean()


def numbered_kmers(text: str) -> list[tuple[str, int]]:
    padded = f"^^{text}^^"
    occurrences = Counter()
    kmers = []
    for start in range(len(padded) - 2):
        kmer = padded[start : start + 3]
        kmers.append((kmer, occurrences[kmer]))
        occurrences[kmer] += 1
    return kmers


@pytest.mark.parametrize(
    "left, right",
    [("aaa", "aaaaaa"), ("ab", "abab"), ("a", "aa"), ("", "a"), ("ab", "ab")],
)
def test_similarity_estimates_collision_probability_over_all_permutations(left, right):
    left_kmers = numbered_kmers(left)
    right_kmers = numbered_kmers(right)

    def select_kmers(kmers, order):
        smallest = sorted(kmers, key=order.index)[:2]
        return [kmer for kmer, _ in sorted(smallest, key=kmers.index)]

    expected = np.mean(
        [
            select_kmers(left_kmers, order) == select_kmers(right_kmers, order)
            for order in permutations({*left_kmers, *right_kmers})
        ]
    )
    assert likeness(OrderMinHash(k=3, n_entries=8192), left, right) == pytest.approx(
        expected, abs=0.04
    )


def reference_fingerprint(text: str, hasher: OrderMinHash) -> bytes:
    """Compute a fingerprint by fully sorting the occurrence-numbered k-mers under each entry's hash function."""

    def mix_hash(value: int) -> int:
        return int(mix_hash64(np.array([value], np.uint64))[0])

    padding = [fingerprints._PADDING_CODE_POINT] * (hasher.k - 1)
    code_points = [*padding, *map(ord, text), *padding]
    occurrences = Counter()
    kmers = []
    item_hashes = []
    for start in range(len(code_points) - hasher.k + 1):
        window = code_points[start : start + hasher.k]
        kmers.append(
            kmer := reduce(
                lambda acc, code_point: (
                    acc * int(fingerprints._ROLLING_BASE) + code_point
                )
                % 2**32,
                window,
            )
        )
        item_hashes.append(mix_hash(kmer << 32 | occurrences[kmer]) % 2**32)
        occurrences[kmer] += 1
    entries = []
    for index, (multiplier, offset) in enumerate(
        zip(*(params.ravel().tolist() for params in make_hash_family(hasher.n_entries)))
    ):
        ranked = sorted(
            ((multiplier * item_hash + offset) % 2**32, position)
            for position, item_hash in enumerate(item_hashes)
        )
        selected_positions = sorted(
            position for _, position in ranked[: hasher.tuple_size]
        )
        entries.append(
            reduce(
                lambda acc, position: mix_hash(acc ^ kmers[position]),
                selected_positions,
                index << 32,
            )
        )
    return b"".join((entry % 2**32).to_bytes(4) for entry in entries)


@pytest.mark.parametrize(
    "method", [OrderMinHash(), OrderMinHash(k=5, tuple_size=4, n_entries=16)]
)
def test_fingerprints_match_full_sort_reference(method):
    max_single_pass_len = fingerprints._KMERS_PER_PASS - method.k + 1
    for text in [
        "",
        "😀",
        "ab" * 3000,
        make_text(1500, 5),
        *(make_text(600, 6)[: max_single_pass_len + extra] for extra in (0, 1)),
    ]:
        assert method.of_text(text) == reference_fingerprint(text, method)


def test_similarity_is_order_sensitive_for_nearly_identical_kmer_sets():
    first = make_text(900, 1)
    second = make_text(900, 2)
    ordered = OrderMinHash(n_entries=1024)
    unordered = OrderMinHash(tuple_size=1, n_entries=1024)
    assert likeness(unordered, first + second, second + first) > 0.98
    assert likeness(ordered, first + second, second + first) == pytest.approx(
        0.5, abs=0.06
    )


def test_similarity_decreases_with_replaced_fraction_of_long_text(spark):
    text = make_text(50_000, 3)
    replacement = make_text(50_000, 4)
    hasher = OrderMinHash(n_entries=512)
    split_offsets = {
        tenths: len(text) * (10 - tenths) // 10 for tenths in (0, 1, 3, 10)
    }
    data = [
        (tenths, text, text[:offset] + replacement[offset : len(text)])
        for tenths, offset in split_offsets.items()
    ]
    pairs_df = make_df(spark, "tenths int, text string, edited string", data)
    pairs_df = pairs_df.withColumn("both", hasher.of_columns("text", "edited"))
    actual = rows(
        pairs_df.select("tenths", hasher.likeness(F.col("both")[0], F.col("both")[1]))
    )
    expected = [((10 - tenths) / (10 + tenths)) ** 2 for tenths, _ in actual]
    assert [similarity for _, similarity in actual] == pytest.approx(expected, abs=0.07)


def test_fingerprints_every_row_from_its_text(spark):
    docs = [
        (None, "a"),
        (1, None),
        (2, ""),
        (3, "😀"),
        (3, "😀"),
        (4, "a"),
        (5, "a\x00"),
    ]
    fingerprinted_df = fingerprint_documents(
        documents(spark, docs).withColumn("fingerprint", F.lit(0))
    )
    actual = rows(fingerprinted_df, "doc_id", "fingerprint")
    assert actual == [
        (doc_id, OrderMinHash().of_text(text or "")) for doc_id, text in docs
    ]
    assert len({fingerprint for _, fingerprint in actual}) == 4
    assert fingerprint_documents(documents(spark, [])).collect() == []
