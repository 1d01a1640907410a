"""Test exact deduplication based on chunk recipes (per-document lists of chunk digests)."""

import hashlib

import pytest

from codestrata.llm import exact_dedup, jobs
from codestrata.runtime import materialize
from tests.building import rows
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_text,
    uses_python_udf,
    run_reference_sql,
    work_of,
)

LONG_TEXT = make_text(60_000, 1)
EDGE_CASE_DOCS = [
    (5, "a b"),
    (3, "ab\n"),
    (1, "ab"),
    (None, "a\tb"),
    (6, "a\N{NO-BREAK SPACE}b"),
    (7, None),
    (8, ""),
    (9, " \x0b\x0c\r"),
    (10, "twice"),
    (10, "twice"),
    (10, "same id"),
    (11, LONG_TEXT),
    (12, LONG_TEXT.replace(" ", "\r\n")),
    (13, LONG_TEXT[:-1] + "😀"),
]


def test_job_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        jobs.find_exact_duplicates(spark, small_dir),
        run_reference_sql("exact_duplicates", small_dir),
    )


@pytest.mark.parametrize(
    "digest_bits", [64, 1], ids=["wide_digests", "colliding_digests"]
)
def test_keeps_longest_duplicate_and_breaks_ties_by_smallest_id(spark, digest_bits):
    result_df = exact_dedup.exact_duplicates(
        documents(spark, EDGE_CASE_DOCS), digest_bits
    )
    assert rows(result_df, "doc_id", "keep_id", "group_size", "kept") == [
        (None, 3, 4, False),
        (1, 3, 4, False),
        (3, 3, 4, True),
        (5, 3, 4, False),
        (6, 6, 1, True),
        (7, 9, 3, False),
        (8, 9, 3, False),
        (9, 9, 3, True),
        (10, 10, 1, True),
        (10, 10, 2, False),
        (10, 10, 2, True),
        (11, 12, 2, False),
        (12, 12, 2, True),
        (13, 13, 1, True),
    ]
    assert rows(result_df.where("doc_id = 7"), "text_sha256") == [
        (hashlib.sha256(b"").hexdigest(),)
    ]


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = documents(spark, EDGE_CASE_DOCS)
    deduped_df = exact_dedup.drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert rows(deduped_df, "doc_id", "kept") == [
        (doc_id, "kept") for doc_id in (3, 6, 9, 10, 10, 12, 13)
    ]


def test_insertion_changes_only_nearby_chunks(spark):
    recipes_df = exact_dedup.compute_chunk_recipes(
        documents(spark, [(1, LONG_TEXT), (2, "inserted" + LONG_TEXT)])
    )
    assert not uses_python_udf(recipes_df)
    first_digests, second_digests = (
        set(digests) for (digests,) in rows(recipes_df, "recipe.digests")
    )
    assert len(first_digests) > 70
    assert len(first_digests - second_digests) <= 5


def test_only_duplicate_chunks_are_shuffled(spark):
    texts = [make_text(4000, seed) for seed in range(60)]
    docs = materialize(documents(spark, list(enumerate(texts + texts[:2]))))
    with work_of(spark) as metrics:
        assert exact_dedup.exact_duplicates(docs).where("NOT kept").count() == 2
    assert 2 * len(texts[0]) / 3 < metrics.shuffled_bytes < sum(map(len, texts)) / 5


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.exact_duplicates(documents(spark, [])).count() == 0
