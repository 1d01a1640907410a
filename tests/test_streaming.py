"""Tests that streaming jobs converge to the batch result regardless of input order, micro-batching or crashes."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from codestrata.plans.refreshing import QUARANTINE_TABLE
from codestrata.sources.warehouse import Warehouse
from codestrata.streaming import jobs
from codestrata.streaming.runner import Pace
from tests.building import commit, day, make_feed_line, issue, page, rows, write_exports

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

# Job -> (last table written, streaming sources, static sources).
STREAM_CASES = {
    jobs.stream_commit_feed: ("live_commits", ["commit_feed"], []),
    jobs.stream_issue_links: (
        "git_commit_jira",
        ["commit_records", "tracker_issues"],
        [],
    ),
    jobs.stream_issue_commit_metrics: (
        "live_issue_commit_metrics",
        ["modified_files"],
        ["commit_records", "tag_logs", "tracker_issues"],
    ),
    jobs.stream_weekly_activity: ("live_weekly_activity", ["commit_records"], []),
    jobs.stream_extract_loads: ("extracts_in_force", ["staged_extracts"], []),
}
SOURCES_WITHOUT_REPLAY = ("commit_feed", "staged_extracts")


def test_heavily_referenced_issue_links_to_commits_ingested_before_and_after_it(
    spark, tmp_path, warehouse_dir
):
    commits = [commit(f"{i:04}", i, "AB-1, and ab-1 again") for i in range(3000)]
    source_dir = write_exports(
        tmp_path, commit_records=commits[:2000], tracker_issues=[issue("AB-2")]
    )
    assert jobs.stream_issue_links(spark, source_dir, warehouse_dir).count() == 0
    write_exports(
        tmp_path, commit_records=commits[1000:], tracker_issues=[issue("AB-1")] * 2
    )
    links_df = jobs.stream_issue_links(spark, source_dir, warehouse_dir)
    assert rows(links_df, "issue_key", "commit_hash") == [
        ("AB-1", record["commit_hash"]) for record in commits
    ]


def test_late_arriving_page_updates_earliest_snapshot_but_not_latest(
    spark, tmp_path, warehouse_dir
):
    def ingest_page(page_id, fetch_day, **fields):
        source_dir = write_exports(
            tmp_path,
            issue_pages=[
                (page_id, "ab", day(fetch_day), page({"issuekey": "AB-1"} | fields))
            ],
        )
        state_df = jobs.stream_issue_state(spark, source_dir, warehouse_dir)
        return rows(
            state_df,
            "resolution",
            "time_spent",
            "last_fetched_at",
            "n_sightings",
            "time_added",
        )

    assert ingest_page(1, 400, timespent="900", resolution="Fixed") == [
        ("Fixed", 900, day(400), 1, 0)
    ]
    assert ingest_page(2, 1, timespent="600") == [("Fixed", 900, day(400), 2, 300)]
    assert ingest_page(3, 400) == [(None, None, day(400), 3, -600)]


def test_invalid_lines_are_quarantined_without_stopping_the_stream(
    spark, tmp_path, warehouse_dir
):
    # The invalid lines are synthetic.
    lines = [
        None,
        "fetch stopped",
        make_feed_line("a", 1, "valid"),
        make_feed_line("a", 1, author_date="unknown"),
    ]
    source_dir = write_exports(
        tmp_path, commit_feed=[(i, day(i), line) for i, line in enumerate(lines)]
    )
    assert rows(
        jobs.stream_commit_feed(spark, source_dir, warehouse_dir), "commit_message"
    ) == [("valid",)]
    assert rows(Warehouse(spark, warehouse_dir)[QUARANTINE_TABLE], "feed_id") == [
        (0,),
        (1,),
        (3,),
    ]


def test_polling_stream_processes_new_files_until_stopped(
    spark, tmp_path, warehouse_dir
):
    table = Warehouse(spark, warehouse_dir).table("live_weekly_activity")

    def wait_for_commit_count(n_commits: int) -> None:
        deadline = time.monotonic() + 120
        while not (
            table.is_written() and rows(table.read(), "n_commits") == [(n_commits,)]
        ):
            assert time.monotonic() < deadline
            time.sleep(0.2)

    source_dir = write_exports(tmp_path, commit_records=[commit("a", 1)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_weekly_activity,
            spark,
            source_dir,
            warehouse_dir,
            Pace(poll_interval="1 second"),
        )
        try:
            wait_for_commit_count(1)
            write_exports(tmp_path, commit_records=[commit("a", 1), commit("b", 2)])
            wait_for_commit_count(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert rows(future.result(), "n_commits") == [(2,)]
