"""Tests that table refreshes are atomic (an interrupted run leaves the old table intact) and idempotent."""

import pytest

from codestrata.plans import refreshing
from codestrata.sources.warehouse import Warehouse
from tests.building import (
    make_change,
    commit,
    day,
    make_feed_line,
    issue,
    page,
    rows,
    stopping_before,
    write_exports,
)


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    added_file = {"new_path": "p\\New.java", "diff": "+a\n+b"}
    return write_exports(
        tmp_path_factory.mktemp("exports"),
        commit_records=[commit("kept", 1, "AB-1 AB-3"), commit("resent", 2, "AB-2")]
        * 2,
        modified_files=[
            make_change("kept", 1, "K", "K"),
            make_change("resent", 1, "R", "R"),
        ],
        commit_feed=[
            (1, day(2), make_feed_line("resent", 2)),
            (
                2,
                day(1),
                make_feed_line("resent", 2, "AB-1", modified_files=[added_file]),
            ),
            (3, day(1), make_feed_line("new", 3, "ab-2", modified_files=[added_file])),
            # Synthetic truncated line.
            (4, day(3), make_feed_line("kept", 1)[:-1]),
        ],
        tracker_issues=[issue("AB-1", 600), issue("AB-2", 600, summary="stored")] * 2,
        issue_pages=[
            (
                9,
                "ab",
                day(1),
                page({"issuekey": "AB-2", "timespent": "1"}, {"issuekey": "AB-3"}),
            ),
            (1, "ab", day(2), page({"issuekey": "AB-2", "timespent": "2"})),
            (
                2,
                "ab",
                day(2),
                page(
                    {"issuekey": "AB-2", "timespent": "3"},
                    {"issuekey": "AB-2", "timespent": "4"},
                ),
            ),
        ],
    )


# Job -> (target table, columns to compare, initial rows, expected rows including the result's last column).
REFRESH_CASES = {
    refreshing.refresh_commits: (
        "git_commits",
        ["commit_hash", "commit_message"],
        [("kept", "AB-1 AB-3"), ("resent", "AB-2")],
        [
            ("kept", "AB-1 AB-3", "kept"),
            ("new", "ab-2", "inserted"),
            ("resent", None, "updated"),
        ],
    ),
    refreshing.refresh_commit_changes: (
        "git_commits_changes",
        ["commit_hash", "file_no", "new_path", "lines_added"],
        [("kept", 1, "K", 0), ("resent", 1, "R", 0)],
        [("kept", 1, "K", 0, False), ("new", 1, "p/New.java", 2, True)],
    ),
    refreshing.refresh_issues: (
        "jira_issues",
        ["issue_key", "time_spent", "summary"],
        [("AB-1", 600, None), ("AB-2", 600, "stored")],
        [
            ("AB-1", 600, None, "kept"),
            ("AB-2", 4, None, "updated"),
            ("AB-3", None, None, "inserted"),
        ],
    ),
    refreshing.refresh_links: (
        "git_commit_jira",
        ["issue_key", "commit_hash"],
        [("AB-1", "kept"), ("AB-2", "resent")],
        [
            ("AB-1", "kept", "kept"),
            ("AB-2", "new", "added"),
            ("AB-2", "resent", "removed"),
            ("AB-3", "kept", "added"),
        ],
    ),
}


@pytest.mark.parametrize("job", REFRESH_CASES, ids=lambda job: job.__name__)
def test_refresh_is_atomic_and_idempotent(spark, source, warehouse_dir, job):
    table_name, columns, initial_rows, expected = REFRESH_CASES[job]
    warehouse = Warehouse(spark, warehouse_dir)
    with stopping_before(f"/{table_name}/", after=1):
        job(spark, source, warehouse_dir)
    assert rows(warehouse[table_name], *columns) == initial_rows

    for _ in range(2):
        result_df = job(spark, source, warehouse_dir)
        assert rows(result_df, *columns, result_df.columns[-1]) == expected
    assert rows(warehouse[table_name], *columns) == [
        row[:-1] for row in expected if row[-1] != "removed"
    ]


def test_invalid_lines_are_quarantined_once_with_a_reason(spark, source, warehouse_dir):
    for _ in range(2):
        accepted_df = refreshing.ingest_commit_feed(spark, source, warehouse_dir)
    assert rows(accepted_df, "commit_hash", "n_files", "feed_id", "n_deliveries") == [
        ("new", 1, 3, 1),
        ("resent", 0, 1, 2),
    ]
    [(feed_id, reason)] = rows(
        Warehouse(spark, warehouse_dir)[refreshing.QUARANTINE_TABLE],
        "feed_id",
        "reason",
    )
    assert feed_id == 4 and "complete JSON object" in reason
