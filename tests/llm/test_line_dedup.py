"""Tests for deduplication of repeated line windows."""

from codestrata.llm import jobs
from codestrata.llm.line_dedup import remove_repeated_lines
from tests.building import rows
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, run_reference_sql


def test_job_matches_reference_sql(spark, small_dir):
    expected = run_reference_sql("without_repeated_lines", small_dir)
    assert any(expected["n_removed_lines"].to_pylist())
    assert_same_rows(jobs.remove_repeated_lines(spark, small_dir), expected)


def test_removes_duplicate_windows_and_keeps_first_occurrence(spark):
    cases = [
        (None, "a\nb\nc", "", [(1, 3)]),
        (1, "a\nb\nc\nd\ne", "a\nb\nc\nd\ne", []),
        (2, "x\na\nb\nc\nd\ny\nc\nd\ne", "x\ny", [(2, 5), (7, 9)]),
        (3, "a\nb\nz\nc", "a\nb\nz\nc", []),
        (4, "\n a\r\n\nb\t\nc\n\nown", "\n\nown", [(2, 5)]),
        (5, "p\nq\nr\np\nq\nr", "p\nq\nr", [(4, 6)]),
        (6, None, None, []),
        (7, "", "", []),
        (8, "\n\n\n\n\n", "\n\n\n\n\n", []),
        (9, "k\nl\nm", "k\nl\nm", []),
        (9, "k\nl\nm", "k\nl\nm", []),
        (10, "k\nl\nm\na\nb\nc", "", [(1, 6)]),
    ]
    docs = documents(spark, [case[:2] for case in cases])
    result = remove_repeated_lines(docs)
    added_columns = ["removed_spans", "n_removed_lines"]
    assert result.columns == [*docs.drop(*added_columns).columns, *added_columns]
    assert [
        (doc_id, text, [tuple(span.values()) for span in spans])
        for doc_id, text, spans in rows(result, "doc_id", "text", "removed_spans")
    ] == [(doc_id, text, spans) for doc_id, _, text, spans in cases]


def test_very_long_document_is_fully_deduplicated(spark):
    text = "\n".join(f"own {number}\nx\ny\nz" for number in range(20_000))
    [(cleaned, n_removed)] = rows(
        remove_repeated_lines(documents(spark, [(1, text)])), "text", "n_removed_lines"
    )
    assert n_removed == 3 * 19_999
    assert cleaned.split("\n") == [
        "own 0",
        "x",
        "y",
        "z",
        *(f"own {number}" for number in range(1, 20_000)),
    ]


def test_empty_table(spark):
    assert remove_repeated_lines(documents(spark, [])).count() == 0
