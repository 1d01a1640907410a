"""End-to-end tests for the corpus pipeline stages."""

import pytest

import corpus_pipeline
from codestrata.llm.tables import read_table
from codestrata.runtime import materialize
from tests.building import rows
from tests.llm.corpus import documents

DOCS_SCHEMA = "doc_id bigint, text string, source string"


def run_pipeline_stages(spark, docs, source_dir) -> dict:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, source_dir))
    return results


def test_each_stage_consumes_previous_stage_output(spark, small_dir):
    labelled = read_table(spark, small_dir, "documents").join(
        read_table(spark, small_dir, "labels"), "doc_id"
    )
    clean_docs = labelled.where(
        "toxic = 0 AND quality = 1 AND lang = 'en' AND n_chars > 2000"
    )
    (first_text,), *_, (second_text,) = rows(clean_docs, "text")
    # The toxic text is synthetic.
    docs = documents(
        spark,
        [
            (None, "it is", None),
            (1, first_text, "a"),
            (2, first_text.replace(" ", "  "), "a"),
            (3, first_text + " and the", "b"),
            (4, second_text, "b"),
            (4, second_text, "b"),
            (5, "the stupid idiot is a worthless pathetic moron and a loser", "a"),
            (6, None, "a"),
            (7, "", None),
            (8, "of the and it is " * 10_000, "a"),
        ],
        DOCS_SCHEMA,
    )
    results = run_pipeline_stages(spark, docs, small_dir)
    ids_by_stage = {
        name: [doc_id for (doc_id,) in rows(result, "doc_id")]
        for name, result in results.items()
    }
    assert ids_by_stage["toxicity"] == [None, 1, 2, 3, 4, 4, 6, 7, 8]
    assert ids_by_stage["exact_dedup"] == [None, 2, 3, 4, 6, 8]
    assert ids_by_stage["near_dedup"] == [None, 2, 4, 6, 8]
    assert ids_by_stage["mixing"] and set(ids_by_stage["mixing"]) <= set(
        ids_by_stage["near_dedup"]
    )
    assert ids_by_stage["sentencepiece"] == ids_by_stage["mixing"]
    assert all(result.dtypes == docs.dtypes for result in list(results.values())[:-1])


def test_empty_table(spark, tiny_dir):
    assert (
        run_pipeline_stages(spark, documents(spark, [], DOCS_SCHEMA), tiny_dir)[
            "sentencepiece"
        ].count()
        == 0
    )


def test_run_encodes_mix_close_to_filtered_corpus_size(spark, tiny_dir):
    encoded = corpus_pipeline.run(spark, tiny_dir)
    assert encoded.count() / read_table(
        spark, tiny_dir, "documents"
    ).count() == pytest.approx(0.8, abs=0.25)
    assert rows(encoded.select("round_trip").distinct()) == [(True,)]
