"""Tests for mixing sources to target weights with Poisson resampling."""

import math
from collections import Counter
from statistics import mean, variance

import pytest

from codestrata.llm import jobs, mixing
from tests.building import make_df, rows
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, uses_python_udf, run_reference_sql

DOCS_SCHEMA = "doc_id bigint, text string, source string"


def test_job_matches_reference_sql(spark, small_dir):
    mixed = jobs.mix_sources(spark, small_dir)
    assert not uses_python_udf(mixed)
    assert_same_rows(mixed, run_reference_sql("mixed_sources", small_dir))


def test_mix_matches_target_weights_and_order_is_independent_of_partitioning(spark):
    sources = ["large"] * 3000 + ["small"] * 500 + [None] * 400 + ["unwanted"] * 100
    docs = documents(
        spark,
        [(doc_id, "text", source) for doc_id, source in enumerate(sources)],
        DOCS_SCHEMA,
    )
    weights = {"large": 1, "small": 2, None: 1, "absent": 5}
    rates = mixing.compute_repetition_rates(docs, weights)
    actual = mixing.mix_sources(docs, rates).collect()
    assert actual == mixing.mix_sources(docs.coalesce(1), rates).collect()
    assert Counter(row.source for row in actual) == pytest.approx(
        {"large": 1000, "small": 2000, None: 1000}, rel=0.1
    )
    assert len({(row.doc_id, row.copy_no) for row in actual}) == len(actual)
    assert len({row.source for row in actual[:30]}) == 3
    assert actual != mixing.mix_sources(docs, rates, seed=1).collect()


def test_copy_counts_follow_poisson_distribution_at_low_and_high_rates(spark):
    docs = make_df(
        spark,
        DOCS_SCHEMA,
        [(doc_id, "", "huge" if doc_id < 60 else "low") for doc_id in range(5060)],
    )
    rates = make_df(
        spark, "source string, rate double", [("huge", 2500.0), ("low", 1.5)]
    )
    counts = rows(mixing.mix_sources(docs, rates).groupBy("doc_id").count())
    high_counts = [count for _, count in counts[:60]]
    low_histogram = Counter(count for _, count in counts[60:])
    assert mean(high_counts) == pytest.approx(2500, abs=25)
    assert variance(high_counts) == pytest.approx(2500, rel=0.6)
    for count in (1, 2, 3, 4):
        assert low_histogram[count] / 5000 == pytest.approx(
            math.exp(-1.5) * 1.5**count / math.factorial(count), abs=0.02
        )


def test_edge_case_rows_are_replicated_unchanged(spark):
    edge_cases = [
        (None, None, None),
        (None, "no id", "a"),
        (1, "", "a"),
        (2, "long " * 200_000, "b"),
    ]
    edge_cases += [(3, "twice", "c")] * 2
    docs = documents(spark, edge_cases, DOCS_SCHEMA)
    rates = mixing.compute_repetition_rates(
        docs, temperature=1, total=60, unit="documents"
    )
    assert [rate for (rate,) in rows(rates, "rate")] == pytest.approx([10] * 4)
    mixed = mixing.mix_sources(docs, rates, annotate=False)
    assert mixed.dtypes == docs.dtypes
    counts = Counter(rows(mixed, "doc_id", "text", "source"))
    assert counts.keys() == set(edge_cases)
    assert counts[edge_cases[-1]] % 2 == 0


def test_empty_table_or_empty_weights_returns_no_rows(spark):
    for docs, weights in (
        (documents(spark, [], DOCS_SCHEMA), None),
        (documents(spark, [(1, "a", "a")], DOCS_SCHEMA), {}),
    ):
        assert (
            mixing.mix_sources(
                docs, mixing.compute_repetition_rates(docs, weights)
            ).count()
            == 0
        )


@pytest.mark.parametrize(
    "arguments", [{"weights": {"a": -1}}, {"total": math.nan}, {"unit": "pages"}]
)
def test_rejects_invalid_arguments(spark, arguments):
    with pytest.raises(ValueError):
        mixing.compute_repetition_rates(documents(spark, [], DOCS_SCHEMA), **arguments)
