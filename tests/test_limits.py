"""Tests for jobs with large and edge-case inputs. The malformed reports are synthetic."""

import json
import re
from unittest import mock

import pytest

from codestrata.plans import quality, restoring
from codestrata.plans.resuming import process_pending
from codestrata.runtime import materialize
from codestrata.schemas import EXPORT_SCHEMAS, WAREHOUSE_SCHEMAS
from codestrata.sources import refactoring_reports, table
from codestrata.sources.extracts import KIND_BY_TABLE
from codestrata.sources.staging import StagingArea
from codestrata.sources.warehouse import Warehouse
from tests.building import make_change, make_df, rows, write_exports


def test_thousands_of_unknown_labels_each_get_a_column(spark, tmp_path):
    report = {
        "commits": [
            {
                "sha1": "a",
                "refactorings": [{"type": f"Label {n:04}"} for n in range(2001)],
            }
        ]
    }
    export_dir = write_exports(
        tmp_path, refactoring_reports=[(1, "ab", json.dumps(report))]
    )
    unknown_labels_df = quality.standardize_columns(spark, export_dir).where(
        "NOT in_vocabulary"
    )
    assert rows(unknown_labels_df, "position", "column_name", "total") == [
        (n + 1, f"Label {n:04}", 1) for n in range(2001)
    ]


def test_processes_every_batch_with_project_filter_pushdown(spark, capsys):
    units_df = make_df(
        spark, "project_name string, version string", [(f"p{n}", "1") for n in range(9)]
    )

    def explain_batch(batch_df):
        batch_df.explain("formatted")
        return batch_df

    assert rows(
        process_pending(
            Warehouse(spark),
            "copied",
            units_df,
            materialize(units_df),
            explain_batch,
            1,
        )
    ) == rows(units_df)
    pushed_upper_bounds = re.findall(
        r"PushedFilters: .*LessThanOrEqual\(project_name,(\w+)\)",
        capsys.readouterr().out,
    )
    assert list(dict.fromkeys(pushed_upper_bounds)) == [f"p{n}" for n in range(9)]


def test_large_diffs_are_staged_in_size_bounded_part_files(spark, tmp_path):
    changes = [
        make_change("h", n, None, "A.java", diff=f"+{n:05}" * 1000) for n in range(500)
    ]
    staging = StagingArea(spark, str(tmp_path), bytes_per_part=100_000)
    staging.write(
        KIND_BY_TABLE["git_commits_changes"],
        make_df(spark, WAREHOUSE_SCHEMAS["git_commits_changes"], changes),
        None,
    )
    part_sizes = [part.stat().st_size for part in tmp_path.glob("**/part-*")]
    assert sum(part_sizes) > 3_000_000 and max(part_sizes) < 5 * staging.bytes_per_part


def test_extracts_load_when_project_name_starts_with_underscore_or_dot(
    spark, tmp_path, warehouse_dir
):
    def write_and_restore(year, sha_by_project):
        for project, sha in sha_by_project.items():
            record = sha and f"{project},{sha},,,,,,,,,,[],1\r\n"
            (tmp_path / f"{project}_GIT_COMMITS_{year}-01-01_00-00-00.csv").write_text(
                record
            )
        return rows(
            restoring.restore_commits(spark, "", warehouse_dir, str(tmp_path)),
            "project_name",
            "commit_hash",
        )

    assert write_and_restore(2022, {"_ab": "old", "_cd": "old"}) == [
        ("_ab", "old"),
        ("_cd", "old"),
    ]
    assert write_and_restore(2023, {"_ab": "a", "_cd": "", ".ef": "e", "gh": "g"}) == [
        (".ef", "e"),
        ("_ab", "a"),
        ("gh", "g"),
    ]


@pytest.mark.parametrize(
    "damaged",
    [
        '{"commits": [{"sha1": 123}]}',
        '{"commits": [{"sha1": "123", "refactorings": [{"type": {"k": 1}}]}]}',
        '{"commits": [{"sha1": "123", "refactorings": [null, {"leftSideLocations": [{"filePath": true}]}]}]}',
        '{"commits": [{"sha1": "123"}]}], "x": [1',
        '{"commits": [{"sha1": "123"}]}, "x": 1',
    ],
)
def test_newer_invalid_report_is_counted_but_does_not_replace_valid_report(
    spark, damaged
):
    valid_report = '{"commits": [{"sha1": "123", "refactorings": [{"type": "Move Class", "description": null}]}]}'
    reports_df = make_df(
        spark,
        EXPORT_SCHEMAS["refactoring_reports"],
        [(1, "ab", valid_report), (2, "ab", damaged)],
    )
    assert rows(
        refactoring_reports.compute_coverage(refactoring_reports.parse(reports_df))
    ) == [("ab", 1, 0, 1, 1)]


def test_repeated_upserts_trigger_compaction(spark):
    target_table = Warehouse(spark).table("updated")
    with mock.patch.object(table, "MAX_LIVE_BATCHES", 2):
        for i in range(5):
            target_table.upsert(
                make_df(spark, "key int, value int", [(i % 2, i)]), ["key"]
            )
    assert rows(target_table.read()) == [(0, 4), (1, 3)]
    assert (
        len({path.rpartition("/")[0] for path in target_table.read().inputFiles()}) == 1
    )
