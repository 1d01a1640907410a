"""Tests for near-duplicate detection and connected components against brute-force references."""

import random
from itertools import combinations

import pytest

from codestrata.llm import jobs, near_dedup
from codestrata.llm.components import find_connected_components
from codestrata.llm.minhash import MinHash
from codestrata.llm.tables import read_table
from tests.building import make_df, rows
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, make_text, run_reference_sql, words, work_of


def reference_component_ids(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_components(texts: list[list[str]]) -> dict:
    shingles = [set(zip(text, text[1:], text[2:])) for text in texts]
    pairs = combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b]) >= 85 * len(shingles[a] | shingles[b])
    ]
    return reference_component_ids(range(len(texts)), edges)


def test_job_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        jobs.find_near_duplicates(spark, small_dir),
        run_reference_sql("near_duplicates", small_dir),
    )


@pytest.mark.parametrize(
    "tile_bytes", [near_dedup.TILE_BYTES, 30_000], ids=["one_tile", "many_tiles"]
)
def test_no_false_negatives_in_large_cluster_near_threshold(spark, tile_bytes):
    rng = random.Random(2)
    texts = [words(150, 1), words(150, 2)]
    for number in range(200):
        edited = list(rng.choice(texts[: 2 + number // 3]))
        for _ in range(rng.randint(1, 6)):
            edited[rng.randrange(150)] = f"edit{rng.random()}"
        texts.append(edited)
    rng.shuffle(texts)
    expected = brute_force_components(texts)
    assert 20 < len(set(expected.values())) < 150

    docs = documents(spark, list(enumerate(map(" ".join, texts))))
    result = near_dedup.near_duplicates(docs, MinHash(3, 0.85), tile_bytes)
    assert dict(rows(result, "doc_id", "component_id")) == expected


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    def make_page(name: str, n_unique_words: int) -> list[str]:
        return [f"common{number}" for number in range(172)] + [
            f"{name}-{number}" for number in range(n_unique_words)
        ]

    # Two pages are near duplicates if they have at most 30 unshared words in total.
    texts = [make_page(f"page{number}", 17 + number % 20) for number in range(400)]
    texts += [make_page("fewer", 14), make_page("more", 16), [*texts[19], "again"]]
    expected = brute_force_components(texts)
    assert {node: root for node, root in expected.items() if node != root} == {
        401: 400,
        402: 19,
    }

    candidate_counts = []
    original_compare = near_dedup._met_in_pairs

    def compare_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_compare(candidates, *args)

    monkeypatch.setattr(near_dedup, "_met_in_pairs", compare_spy)
    docs = documents(spark, list(enumerate(map(" ".join, texts))))
    result = near_dedup.near_duplicates(docs, MinHash(3, 0.85), tile_bytes=30_000)
    assert dict(rows(result, "doc_id", "component_id")) == expected
    assert 0 < sum(candidate_counts) < 2 * len(texts)


def test_corpus_without_skewed_buckets_runs_few_jobs_and_no_broadcast(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    with work_of(spark) as metrics:
        assert 0 < near_dedup.drop_near_duplicates(docs).count() < 1000
    assert metrics.n_jobs <= 60
    assert metrics.plans and not any(
        "BroadcastExchange" in plan for plan in metrics.plans
    )


def test_edge_case_rows_and_threshold_boundary(spark):
    long_text = make_text(50_000, 3)
    tokens = [f"w{number}" for number in range(22)]
    cases = [
        (None, "two words", 1, 4, False),
        (1, None, 0, 1, True),
        (2, "", 0, 2, True),
        (3, " \n", 0, 3, True),
        (4, "Two\tWORDS", 1, 4, True),
        (4, "Two\tWORDS", 1, 4, True),
        (5, "two", 1, 5, True),
        (6, "É é", 1, 6, True),
        (7, "é é", 1, 7, True),
        (8, "a a a a a a", 1, 8, True),
        (9, "a a a", 1, 8, False),
        (10, " ".join(tokens), 20, 10, True),
        (11, " ".join(tokens[:-3]), 17, 10, False),
        (12, " ".join(tokens[4:]), 16, 12, True),
        (13, long_text, 49_998, 13, True),
        (14, long_text + " end", 49_999, 13, False),
    ]
    result = near_dedup.near_duplicates(
        documents(spark, [case[:2] for case in cases]), MinHash(3, 0.85)
    )
    assert rows(result) == [(doc_id, *expected) for doc_id, _, *expected in cases]


def test_finds_connected_components_of_chain_and_star_graphs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, node) for node in range(500, 600)),
        (700, 700),
        (702, 701),
        (701, 702),
    ]
    expected = reference_component_ids({node for edge in edges for node in edge}, edges)
    result = find_connected_components(
        make_df(spark, "node bigint, other bigint", edges)
    )
    assert rows(result) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 0.95])
def test_lsh_band_length_bounds_false_negative_rate(threshold):
    band_length = MinHash(threshold=threshold).band_length
    assert (
        band_length > 1 and (1 - threshold**band_length) ** (256 // band_length) <= 1e-4
    )


def test_empty_table(spark):
    assert near_dedup.near_duplicates(documents(spark, [])).count() == 0
