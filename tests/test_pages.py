"""Test the issue page jobs against a reference built on Python's HTML parser, since SQL cannot parse the pages."""

import re
from collections import defaultdict
from contextlib import suppress
from datetime import datetime
from html.parser import HTMLParser
from xml.etree.ElementTree import TreeBuilder

import pyarrow.parquet as pq
import pytest

from codestrata.plans import loading, refreshing
from codestrata.schemas import ISSUE_FIELDS
from codestrata.sources.issue_pages import CELL_CLASSES
from codestrata.streaming import jobs
from tests.building import make_arrow_table, rows
from tests.comparing import assert_same_rows, run_reference_sql


class DocumentTree(HTMLParser):
    """Parse a well-formed HTML page into an element tree."""

    def __init__(self, html: str):
        super().__init__()
        self.builder = TreeBuilder()
        self.root = self.builder.start("root", {})
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        self.builder.start(tag, dict(attrs))

    def handle_endtag(self, tag):
        self.builder.end(tag)

    def handle_data(self, data):
        self.builder.data(data.strip())


def field(row, cell_class: str, data_type: str):
    cells = (
        cell
        for cell in row.findall("td")
        if cell_class in cell.get("class", "").split()
    )
    text = next(("".join(cell.itertext()) for cell in cells), "")
    match data_type:
        case "string":
            return text or None
        case "array<string>":
            return text.split()
        case "bigint":
            return int(text) if text.isdecimal() else None
    with suppress(ValueError):
        return datetime.strptime(text, "%d/%b/%y %H:%M" if " " in text else "%d/%b/%y")
    return None


def export(source_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def sightings(small_dir) -> dict[tuple, list[dict]]:
    """Return the parsed page rows grouped by (project, issue key), oldest first."""
    observations_by_issue = defaultdict(list)
    for page in sorted(
        export(small_dir, "issue_pages"),
        key=lambda row: (row["fetched_at"], row["page_id"]),
    ):
        issues = [
            {
                name: field(row, cell_class, data_type)
                for (name, data_type), cell_class in zip(
                    ISSUE_FIELDS.items(), CELL_CLASSES
                )
            }
            for row in next(DocumentTree(page["html"] or "").root.iter("tbody"), [])
        ]
        for row_no, issue in enumerate((row for row in issues if row["issue_key"]), 1):
            observations_by_issue[page["project_name"], issue["issue_key"]].append(
                page | issue | {"row_no": row_no}
            )
    assert len(observations_by_issue) > 100
    return dict(observations_by_issue)


@pytest.fixture(scope="module")
def current_issues(small_dir, sightings) -> dict[tuple, dict]:
    existing = {
        (row["project_name"], row["issue_key"]): row
        for row in export(small_dir, "tracker_issues")
    }
    merged = {key: row | {"status": "kept"} for key, row in existing.items()}
    for key, observations in sightings.items():
        merged[key] = observations[-1] | {
            "status": "updated" if key in existing else "inserted"
        }
    return merged


def links(commits: list[dict], issue_keys) -> set[tuple]:
    keys_by_project = defaultdict(list)
    for project, key in issue_keys:
        keys_by_project[project].append(key)
    return {
        (commit["project_name"], key, commit["commit_hash"])
        for commit in commits
        for message in [(commit["commit_message"] or "").lower()]
        for key in keys_by_project[commit["project_name"]]
        if key.lower() in message and re.search(rf"\b{key.lower()}\b", message)
    }


def assert_matches(actual_df, expected: list[dict]) -> None:
    assert_same_rows(actual_df, make_arrow_table(dict(actual_df.dtypes), expected))


def test_load_issue_pages_matches_reference(spark, small_dir, sightings):
    assert_matches(
        loading.load_issue_pages(spark, small_dir), sum(sightings.values(), [])
    )


def test_refresh_issues_matches_reference(spark, small_dir, current_issues):
    assert_matches(
        refreshing.refresh_issues(spark, small_dir), list(current_issues.values())
    )


def test_stream_issue_state_matches_reference(spark, small_dir, sightings):
    def compute_final_state(observations: list[dict]) -> dict:
        first, last = observations[0], observations[-1]
        time_added = (last["time_spent"] or 0) - (first["time_spent"] or 0)
        return last | {
            "last_fetched_at": last["fetched_at"],
            "n_sightings": len(observations),
            "time_added": time_added,
        }

    assert_matches(
        jobs.stream_issue_state(spark, small_dir),
        list(map(compute_final_state, sightings.values())),
    )


def test_refresh_links_matches_reference(spark, small_dir, current_issues):
    old_links = {
        tuple(row.values())
        for row in run_reference_sql("load_commit_issue_links", small_dir).to_pylist()
    }
    new_links = links(
        run_reference_sql("refresh_commits", small_dir).to_pylist(), current_issues
    )
    links_by_status = {
        "added": new_links - old_links,
        "removed": old_links - new_links,
        "kept": old_links & new_links,
    }
    expected = [
        (*link, status)
        for status, status_links in links_by_status.items()
        for link in status_links
    ]
    assert rows(refreshing.refresh_links(spark, small_dir)) == sorted(expected)
