"""Tests for staging extracts and restoring tables from them. The malformed records are synthetic."""

from datetime import UTC, datetime
from functools import partial

import pytest

from codestrata.plans import restoring
from codestrata.runtime import run_in_parallel
from codestrata.schemas import WAREHOUSE_SCHEMAS
from codestrata.sources.extracts import KIND_BY_TABLE, EXTRACT_KINDS
from codestrata.sources.staging import StagingArea
from codestrata.sources.warehouse import Warehouse
from tests.building import (
    make_arrow_table,
    make_change,
    make_df,
    rows,
    stopping_before,
    write_exports,
)
from tests.comparing import assert_same_rows

EDGE_CASE_VALUES = {
    "string": ' naïve, "quoted"\\\n\nline ',
    "int": -19_800,
    "bigint": 2**62,
    "double": 1e-7 / 3,
    "boolean": False,
    "timestamp": datetime(2021, 3, 13, 21, 0, tzinfo=UTC),
    "timestamp_ntz": datetime(2021, 3, 14, 2, 30),
    "array<string>": ["1.0,", "it's", ""],
}
PROJECT_NAME = "a_b =%é"


def test_every_extract_kind_round_trips_through_staging(spark, tmp_path, warehouse_dir):
    base_row = {
        "project_name": PROJECT_NAME,
        "commit_hash": "h",
        "file_no": None,
        "refactoring_path": "p/A.java",
        "package": "p",
    }
    rows_by_kind = {
        kind: [
            {
                name: EDGE_CASE_VALUES[data_type]
                for name, data_type in WAREHOUSE_SCHEMAS[kind.table].items()
            }
            | base_row,
            base_row,
            base_row,
        ]
        for kind in EXTRACT_KINDS
    }
    staging = StagingArea(spark, str(tmp_path / "staging"))
    run_in_parallel(
        spark,
        *(
            partial(
                staging.write,
                kind,
                make_df(spark, WAREHOUSE_SCHEMAS[kind.table], rows_by_kind[kind]),
                None,
            )
            for kind in EXTRACT_KINDS
        ),
    )
    report_df = restoring.restore_warehouse(
        spark, str(tmp_path), warehouse_dir, staging.path
    )
    assert rows(report_df, "project_name", "n_loaded", "n_rejected") == [
        (PROJECT_NAME, 3, 0)
    ] * len(EXTRACT_KINDS)
    for kind, expected in rows_by_kind.items():
        assert_same_rows(
            Warehouse(spark, warehouse_dir)[kind.table],
            make_arrow_table(WAREHOUSE_SCHEMAS[kind.table], expected),
        )


def test_staging_writes_plain_csv_and_preserves_extracts_with_other_timestamps(
    spark, tmp_path
):
    staging_dir = tmp_path / "staging"
    changes = [
        make_change("h", 1, None, "A.java", diff='+a\r\n-"b"\0\r', methods=["m"])
    ]
    source_dir = write_exports(tmp_path / "exports", modified_files=changes)
    restoring.stage_extracts(spark, source_dir, str(staging_dir), "2030-01-01_00-00-00")
    [part_file] = staging_dir.glob(
        "**/*ab_GIT_COMMIT_CHANGES_2030-01-01_00-00-00.csv/part-*"
    )

    for _ in range(2):
        totals_df = restoring.stage_extracts(
            spark, source_dir, str(staging_dir), "2020-01-01_00-00-00"
        )
        assert rows(totals_df) == [
            ("ab", "ab_GIT_COMMIT_CHANGES_2020-01-01_00-00-00.csv", 1, 1, 1, 8)
        ]
    assert (
        part_file.read_bytes()
        == b'ab,h,,A.java,ModificationType.MODIFY,"+a\r\n-""b""\0\r",1,1,,,,[\'m\']\r\n'
    )
    with pytest.raises(ValueError):
        restoring.stage_extracts(spark, source_dir, str(staging_dir), "latest")


def test_latest_extract_is_selected_from_external_files_and_completed_runs_only(
    spark, tmp_path
):
    kind = KIND_BY_TABLE["git_commit_jira"]
    staging = StagingArea(spark, str(tmp_path))
    links_df = make_df(
        spark,
        WAREHOUSE_SCHEMAS[kind.table],
        [(project, "X-1", "staged") for project in ("ab", "cd", "ef")],
    )
    staging.write(kind, links_df, "2022-01-01_00-00-00")
    with stopping_before("run=2"):
        staging.write(kind, links_df, "2029-01-01_00-00-00")
    for project, year, content in [
        ("ab", 2021, "X-1,older"),
        ("cd", 2023, "X-1,newer"),
        ("ef", 2023, ""),
    ]:
        (tmp_path / f"{project}_GIT_COMMIT_JIRA_{year}-01-01_00-00-00.csv").write_text(
            content
        )
    latest_df = staging.read_newest([kind]).where("content <> ''")
    assert rows(latest_df, "project_name", "content") == [
        ("ab", "X-1,staged\r\n"),
        ("cd", "X-1,newer"),
    ]


def test_restore_quarantines_malformed_records_and_overwrites_only_loaded_projects(
    spark, tmp_path, warehouse_dir
):
    def make_csv_record(project, sha):
        return f'{project},{sha},"two\r\nli\0nes",,03/27/2021 14:30:00,-3600,,bad,0,True,yes,[],2h\r\n'

    staged_files = [
        ("ab_GIT_COMMITS_2022-01-01_00-00-00.csv", make_csv_record("ab", "old")),
        (
            "ab_GIT_COMMITS_2023-01-01_00-00-00.csv",
            make_csv_record("ab", "a")
            + "\r\ncut\r\n"
            + make_csv_record("", "nameless"),
        ),
        ("cd_GIT_COMMITS_2023-01-01_00-00-00.csv", make_csv_record("cd", "c")),
    ]
    source_dir = write_exports(tmp_path / "first", staged_extracts=staged_files)
    restoring.restore_commits(spark, source_dir, warehouse_dir)
    parsed_values = (
        "two\nlines",
        None,
        datetime(2021, 3, 27, 13, 30, tzinfo=UTC),
        -3600,
        None,
        None,
        0,
        True,
        None,
        [],
        None,
    )
    assert rows(restoring.restore_commits(spark, source_dir, warehouse_dir)) == [
        (None, "nameless", *parsed_values),
        ("ab", "a", *parsed_values),
        ("cd", "c", *parsed_values),
    ]
    warehouse = Warehouse(spark, warehouse_dir)
    assert rows(warehouse["rejected_extract_records"], "file_name", "record") == [
        (staged_files[1][0], "cut")
    ]

    empty_extract_dir = write_exports(
        tmp_path / "second",
        staged_extracts=[("ab_GIT_COMMITS_2024-01-01_00-00-00.csv", None)],
    )
    assert rows(
        restoring.restore_commits(spark, empty_extract_dir, warehouse_dir),
        "commit_hash",
    ) == [("c",)]
    assert warehouse["rejected_extract_records"].isEmpty()
