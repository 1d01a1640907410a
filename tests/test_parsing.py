"""Tests for parsing the export text formats. All malformed documents here are synthetic."""

import json
from datetime import datetime

from codestrata.schemas import EXPORT_SCHEMAS
from codestrata.sources import (
    commit_feed,
    extracts,
    issue_pages,
    refactoring_reports,
    smell_reports,
    tag_logs,
)
from codestrata.sources.exports import Exports
from codestrata.sources.html_table import body_rows
from tests.building import day, make_feed_line, make_df, page, rows, write_exports


def test_tag_log_preserves_line_order_and_skips_malformed_and_duplicate_lines(spark):
    log = (
        "warning: two refs are named v1\r\n"
        "h0,no date,tag: v2\r\n"
        "h1,2020-03-01 00:00:00 +0000,HEAD -> main, tag: rel/1 , tag: build-7\r\n\r\n"
        "h2,2020-01-01 00:00:00 +0000,grafted\n"
        "h3,2020-02-01 00:00:00 +0000,tag: v2\r\n"
        "h4,2020-04-01 00:00:00 +0000,tag: v2"
    )
    versions_df = tag_logs.parse_tag_versions(
        make_df(
            spark, EXPORT_SCHEMAS["tag_logs"], [("ab", log), ("cd", None), ("ef", "")]
        )
    )
    assert rows(versions_df) == [
        ("ab", "rel/1 ", "h1", day(60), None, 1, "rel-1 "),
        ("ab", "v2", "h3", day(31), "rel/1 ", 2, "v2"),
    ]


def test_body_rows_selects_cells_by_class_and_handles_nested_markup():
    html = """<!DOCTYPE html><script>x = "<tbody>"</script><table><thead><tr><td class="a">head</td></tr></thead>
        <TBODY><tr><td class="a-icon">no</td><TD title="x > y class=b" CLASS='nav a'> one&nbsp;<b> &amp; </b>1 < 2</TD>
        <td class="a">second</td><!-- <td class="b">hidden</td> -->
        <td class=c>in<table><tbody><tr><td class="b"> nested </td></tr></tbody></table>out</td></tr>
        <tr><td class="b">unclosed<td class="a">&nbsp;<tr></TBODY></table>
        <table><tbody><tr><td class="a">legend</td></tr></tbody></table>"""
    assert body_rows(html, "abc") == [
        ["one&1 < 2", None, "innestedout"],
        [None, "unclosed", None],
        [None] * 3,
    ]
    assert body_rows("<html>Service unavailable", "abc") == []


def test_page_rows_are_cast_and_numbered_after_dropping_missing_keys(spark):
    html = page(
        {
            "issuekey": "AB-1",
            "created": "05/Mar/99",
            "timespent": "600",
            "fixVersions": "1.0,&nbsp;1.1",
        },
        {"issuekey": " ", "summary": "no key"},
        {"issuekey": "AB-1", "created": "31/Feb/23 10:00", "timespent": "2h"},
    )
    pages_df = make_df(
        spark,
        EXPORT_SCHEMAS["issue_pages"],
        [(1, "ab", day(0), html), (2, "ab", day(0), None)],
    )
    assert rows(
        issue_pages.parse_issue_observations(pages_df),
        "row_no",
        "issue_key",
        "creation_date",
        "time_spent",
        "fix_versions",
    ) == [
        (1, "AB-1", datetime(1999, 3, 5), 600, ["1.0,", "1.1"]),
        (2, "AB-1", None, None, []),
    ]


def test_malformed_or_schema_violating_feed_lines_are_quarantined(spark):
    minimal_record = {
        "project_name": "ab",
        "commit_hash": "a",
        "commit_seq": 1,
        "author_date": "2024-02-12T18:43:08+01:00",
    }
    valid_lines = [
        json.dumps(minimal_record),
        make_feed_line("a", 1, extra={"author": 5}, modified_files=[{"methods": None}]),
    ]
    invalid_overrides = [
        {"commit_hash": None},
        {"commit_seq": "1"},
        {"commit_seq": 1.5},
        {"author": 5},
        {"author_date": "unknown"},
        {"committer_date": 17},
        {"author_timezone": 2**40},
        {"in_main_branch": "true"},
        {"parents": "abc"},
        {"parents": [1]},
        {"modified_files": [{"n_loc": "many"}]},
        {"modified_files": [{"diff": ["+a"]}]},
    ]
    invalid_lines = [
        None,
        "",
        "fetch stopped",
        valid_lines[0][:-1],
        valid_lines[0] * 2,
        *(json.dumps(minimal_record | override) for override in invalid_overrides),
    ]
    feed_df = make_df(
        spark,
        EXPORT_SCHEMAS["commit_feed"],
        [(i, day(0), line) for i, line in enumerate(valid_lines + invalid_lines)],
    )
    quarantined = rows(
        commit_feed.get_invalid_deliveries(commit_feed.parse_deliveries(feed_df)),
        "feed_id",
        "line",
    )
    assert [line for _, line in quarantined] == invalid_lines


def test_latest_valid_delivery_replaces_entire_record(spark):
    feed_rows = [
        (9, day(1), make_feed_line("a", 1, "older", author="Ann")),
        (2, day(2), make_feed_line("a", 1, "tied")),
        (3, day(2), make_feed_line("a", 1, "winner", parents=["x", "y"])),
        (4, day(3), make_feed_line("a", 1, "invalid", commit_seq=None)),
    ]
    latest_df = commit_feed.get_latest_deliveries(
        commit_feed.parse_deliveries(
            make_df(spark, EXPORT_SCHEMAS["commit_feed"], feed_rows)
        )
    )
    assert rows(
        latest_df, "commit_message", "author", "merge", "feed_id", "n_deliveries"
    ) == [("winner", None, True, 3, 3)]


def test_latest_valid_report_is_used_for_each_commit(spark):
    def make_refactoring(refactoring_type, *paths):
        return {
            "type": refactoring_type,
            "description": "d",
            "leftSideLocations": [{"filePath": path} for path in paths],
        }

    def make_report(*entries):
        return json.dumps(
            {
                "commits": [
                    {"sha1": sha, "refactorings": refactorings}
                    for sha, refactorings in entries
                ]
            },
            indent=1,
        )

    reports = [
        (
            1,
            "ab",
            make_report(
                ("a", [make_refactoring("Old")]),
                ("b", [make_refactoring("X", "p/q/A.java", "B.java")] * 2),
                (None, [make_refactoring("Y")]),
            ),
        ),
        (
            2,
            "ab",
            make_report(
                ("a", None),
                ("c", [make_refactoring("Y")]),
                ("c", [make_refactoring("Z", "Top.java")]),
            ),
        ),
        (3, "ab", make_report(("b", []))[:-2]),
        (4, "cd", '{"commits": null}'),
        (5, "cd", None),
    ]
    parsed_df = refactoring_reports.parse(
        make_df(spark, EXPORT_SCHEMAS["refactoring_reports"], reports)
    )
    assert rows(
        refactoring_reports.findings(parsed_df),
        "commit_hash",
        "refactoring_type",
        "package",
    ) == [
        ("b", "X", "p/q"),
        ("b", "X", "p/q"),
        ("c", "Y", None),
        ("c", "Z", ""),
    ]
    assert rows(refactoring_reports.rejected(parsed_df)) == [
        ("ab", 3),
        ("cd", 4),
        ("cd", 5),
    ]
    assert rows(refactoring_reports.compute_coverage(parsed_df)) == [
        ("ab", 3, 1, 4, 1),
        ("cd", 0, 0, 0, 2),
    ]


def test_smell_records_are_parsed_using_csv_header(spark, tmp_path):
    content = (
        "Project Name,Package Name,Type Name,Method Name,Smell,Cause,Line\r\n"
        'ab,org.p,T,m,Magic Number," a, ""b""\r\nc\\",7\r\n\r\n'
        "ab,org.p,T,m,,\r\n"
        "ab,org.p,T,m,Too Short\r\n"
    )
    report = ("ab", "1", "src\\java//", "ImplementationSmells.csv", content, None)
    ignored_reports = [
        ("ab", "1", "src", "TypeMetrics.csv", content, None),
        ("ab", "1", "src", "DesignSmells.csv", "", None),
    ]
    parsed_df = smell_reports.read(
        Exports(
            spark,
            write_exports(tmp_path, smell_reports=[report, report, *ignored_reports]),
        )
    )
    assert rows(smell_reports.findings(parsed_df), "package", "smell", "cause") == [
        ("src/java/org/p", None, None),
        ("src/java/org/p", "Magic Number", ' a, "b"\r\nc\\'),
    ]
    assert rows(smell_reports.rejected(parsed_df), "record") == [
        ("ab,org.p,T,m,Too Short",)
    ]


def test_identify_extracts_requires_exact_file_name_match(spark):
    file_names = [
        "a_b_GIT_COMMITS_2022-03-07_16-27-25.csv",
        "a_GIT_COMMITS_GIT_COMMIT_JIRA_2022-03-07_16-27-25.csv",
        "a_REFACTORING_MINER_2022-03-07_16-27-25.json",
        "a_REFACTORING_MINER_2022-03-07_16-27-25.csv",
        "a_GIT_COMMITS_2022-03-07_16-27-25.csv.bak",
        "a_GIT_COMMITS_2022-02-30_16-27-25.csv",
        "a_git_commits_2022-03-07_16-27-25.csv",
        "_GIT_COMMITS_2022-03-07_16-27-25.csv",
    ]
    extracts_df = extracts.identify_extracts(
        make_df(spark, "file_name string", [(name,) for name in file_names])
    )
    assert rows(extracts_df, "project_name", "kind") == [
        ("a", "REFACTORING_MINER"),
        ("a_GIT_COMMITS", "GIT_COMMIT_JIRA"),
        ("a_b", "GIT_COMMITS"),
    ]
