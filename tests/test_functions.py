"""Tests for the path, timestamp, text, CSV and JSON column expressions."""

import csv
import io
from datetime import UTC, date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from codestrata.functions import csv_text, paths, text, times
from codestrata.functions.json_text import parse_object
from tests.building import evaluate_expression


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


CASES = {
    paths.forward_slashes: {"a\\b/c\\D.java": "a/b/c/D.java"},
    paths.folder: {"a/ü/C.java": "a/ü", "C.java": "", "/C.java": "", "a/": "a", "": ""},
    paths.has_java_extension: {
        "X.java": True,
        "X.JAVA": True,
        "runjava": False,
        "X.java.orig": False,
    },
    paths.is_named_java: {
        "X.JAVA": True,
        "runjava": True,
        "X.java.orig": False,
        "java/": False,
    },
    paths.path_safe: {"rel/1.0/x": "rel-1.0-x"},
    text.label_name: {
        "Hub-like Modularization": "hub-like_modularization",
        " Move  Class": "_move__class",
    },
    text.parse_digits: {
        "007": 7,
        "2h": None,
        "-5": None,
        " 5": None,
        "5\n": None,
        "9" * 20: None,
    },
    text.issue_number: {
        "AB-12": 12,
        "AB-01": 1,
        "A-B-1": None,
        "AB-": None,
        "12": None,
        "AB-" + "9" * 20: None,
    },
    text.parse_list: {
        "[]": [],
        "['1.0,', '1.1']": ["1.0,", "1.1"],
        """["it's", None, 'None', '']""": ["it's", None, "None", ""],
        "[1, 2]": None,
        "['open": None,
    },
    times.parse_tag_time: {
        "2020-01-10 12:00:00 -0500": utc(2020, 1, 10, 17),
        "2020-01-10 12:00:00 +0530": utc(2020, 1, 10, 6, 30),
        "2021-02-29 12:00:00 +0000": None,
        "2020-01-10 12:00:00": None,
        "no date": None,
    },
    times.parse_instant: {
        "2024-02-12T18:43:08+01:00": utc(2024, 2, 12, 17, 43, 8),
        "2021-03-27 14:30:00Z": utc(2021, 3, 27, 14, 30),
        "2024-02-12T18:43:08": None,
        "now": None,
    },
    times.parse_wall_clock: {
        "2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30),
        "2021-03-14": None,
    },
    times.parse_extract_stamp: {
        "2022-03-13_02-27-25": datetime(2022, 3, 13, 2, 27, 25),
        "2024-13-45_00-00-00": None,
        "2024-01-01_24-00-00": None,
    },
    times.parse_tracker_time: {
        "14/Mar/21 02:30": datetime(2021, 3, 14, 2, 30),
        "05/Mar/68": datetime(2068, 3, 5),
        "05/Mar/69": datetime(1969, 3, 5),
        "29/Feb/00": datetime(2000, 2, 29),
        "31/Feb/23 10:00": None,
        "05/Foo/21": None,
        "05/Mar/2021": None,
        "Yesterday": None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_returns_expected_values_and_propagates_null(spark, function):
    cases = CASES[function] | {None: None}
    assert dict(zip(cases, evaluate_expression(spark, function("x"), cases))) == cases


def test_relative_path_starts_after_first_directory_matching_project_name(spark):
    actual = evaluate_expression(
        spark,
        paths.to_repository_relative("x", F.lit("ab")),
        ["/ab_tmp/ab/x/ab/Y.java", "/AB/Y", "ab/Y"],
    )
    assert actual == ["x/ab/Y.java", None, None]


def test_commit_time_round_trips_in_session_time_zone_dst_gap(spark):
    instant = utc(2021, 3, 14, 1, 30)
    offset_seconds_west = F.lit(-3600)
    assert evaluate_expression(
        spark,
        times.format_commit_time("x", offset_seconds_west),
        [instant],
        "timestamp",
    ) == ["03/14/2021 02:30:00"]
    assert evaluate_expression(
        spark,
        times.parse_commit_time("x", offset_seconds_west),
        ["03/14/2021 02:30:00"],
    ) == [instant]


def test_weeks_start_on_monday_in_utc(spark):
    instants = [utc(2024, 1, 7, 23, 59, 59), utc(2024, 1, 8), utc(1969, 12, 31, 12)]
    expected = [date(2024, 1, 1), date(2024, 1, 8), date(1969, 12, 29)]
    assert (
        evaluate_expression(spark, times.week_start("x"), instants, "timestamp")
        == expected
    )


def test_diff_lines_are_split_at_line_feeds_only(spark):
    diffs = [["+a", "+++ b/x", "++i;", "+", " +", "a\r+b"], [""], None]
    assert evaluate_expression(
        spark, text.count_diff_lines("x", "+"), diffs, "array<string>"
    ) == [3, 0, 0]


@given(
    st.lists(
        st.lists(st.none() | st.text("a'\"\\, []\nNone", max_size=6), max_size=4),
        min_size=40,
    )
)
def test_list_serialization_round_trips(spark, lists):
    assert (
        evaluate_expression(
            spark, text.parse_list(text.format_list("x")), lists, "array<string>"
        )
        == lists
    )


@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "é", " ", '"', ",", "\n", "\r\n", "\\"]), max_size=14
        ),
        min_size=60,
    )
)
def test_csv_parsing_matches_standard_library(spark, token_lists):
    contents = ["".join(tokens) for tokens in token_lists]
    expected = [
        [record for record in csv.reader(io.StringIO(content, newline="")) if record]
        for content in contents
    ]
    assert (
        evaluate_expression(
            spark,
            F.transform(csv_text.split_records("x"), csv_text.split_fields),
            contents,
        )
        == expected
    )


def test_multi_megabyte_csv_field_round_trips(spark):
    value = '+ log("a, b");\\\r\n' * 200_000
    record = csv_text.join_fields([F.lit(None), F.col("x"), F.lit(" end ")])
    fields = F.transform(csv_text.split_records(record), csv_text.split_fields)
    assert evaluate_expression(spark, fields, [value]) == [[["", value, " end "]]]


def test_parse_object_requires_single_complete_json_object_matching_schema(spark):
    # The malformed documents are synthetic.
    valid = ['{"n": 1}', ' {\n"n": 1, "other": [2]}\n']
    invalid = [
        None,
        "",
        "null",
        "[]",
        '[{"n": 1}]',
        '{"n": 1',
        '{"n": "1"}',
        '{"n": 1} x',
        '{"n": 1},{"n": 1}',
        "{'n': 1}",
    ]
    assert evaluate_expression(spark, parse_object("x", "n int"), valid + invalid) == [
        {"n": 1}
    ] * len(valid) + [None] * len(invalid)
