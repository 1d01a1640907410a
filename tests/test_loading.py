"""Tests for warehouse loading and population: reruns, failure recovery and project selection."""

import json

import pytest

from codestrata.plans import loading, populating
from codestrata.plans.configuration import RunConfig
from codestrata.schemas import WAREHOUSE_SCHEMAS
from codestrata.sources.warehouse import Warehouse
from tests.building import (
    commit,
    day,
    issue,
    n_scans,
    page,
    rows,
    stopping_before,
    make_tag_log,
    write_exports,
    written_plans,
)


def make_declaration(
    declaration_id: int, project_name: str, branch: str = "master", **fields
) -> dict:
    return {
        "declaration_id": declaration_id,
        "project_name": project_name,
        "repo_main_branch": branch,
    } | fields


def write_two_project_exports(folder, commits) -> str:
    """Write exports for the declared projects ab and cd. Issue AB-2 appears only on a saved issue page."""
    return write_exports(
        folder,
        project_declarations=[
            make_declaration(1, "ab", "main", repo_link="old"),
            make_declaration(2, "AB"),
            make_declaration(3, "cd"),
        ],
        commit_records=commits,
        modified_files=[],
        tag_logs=[("ab", make_tag_log(("v1", "a", 50)))],
        tracker_issues=[issue("AB-1")],
        issue_pages=[(1, "ab", day(0), page({"issuekey": "AB-2"}))],
        # The truncated report and the record with missing fields are synthetic test data.
        refactoring_reports=[(7, "ab", '{"commits": [')],
        smell_reports=[
            (
                "ab",
                "v1",
                "src",
                "DesignSmells.csv",
                "Package,Smell,Cause\nshort\n",
                None,
            )
        ],
        file_measures=[],
    )


INITIAL_COMMITS = [
    commit("a", 1, "AB-1"),
    commit("b", 2, "AB-2"),
    commit("c", 1, project="cd"),
    commit("x", 1, project="stray"),
]
SECOND = [commit("z", 1, project="cd")]


def test_load_overwrites_only_input_projects_even_when_empty(
    spark, tmp_path, warehouse_dir
):
    logs = [(project, make_tag_log(("v1", "a", 1))) for project in ("ab", "cd", "ef")]
    loading.load_project_versions(
        spark, write_exports(tmp_path / "first", tag_logs=logs), warehouse_dir
    )
    updated_dir = write_exports(
        tmp_path / "second", tag_logs=[("ab", make_tag_log(("v2", "b", 2))), ("cd", "")]
    )
    for _ in range(2):
        versions_df = loading.load_project_versions(spark, updated_dir, warehouse_dir)
        assert rows(versions_df, "project_name", "version") == [
            ("ab", "v2"),
            ("ef", "v1"),
        ]


def test_autopopulate_recovers_from_interruption_and_reloads_single_project(
    spark, tmp_path, warehouse_dir
):
    source_dir = write_two_project_exports(tmp_path / "first", INITIAL_COMMITS)
    with stopping_before("/jira_issues/"):
        loading.autopopulate_warehouse(spark, source_dir, warehouse_dir)
    counts = rows(loading.autopopulate_warehouse(spark, source_dir, warehouse_dir))
    assert [row[:2] for row in counts] == [
        (project, name)
        for project in ("ab", "cd")
        for name in sorted(WAREHOUSE_SCHEMAS)
    ]
    assert {name: n for project, name, n in counts if project == "ab" and n} == {
        "projects": 1,
        "project_versions": 1,
        "git_commits": 2,
        "git_commit_release": 2,
        "git_commit_jira": 2,
        "jira_issues": 2,
    }
    warehouse = Warehouse(spark, warehouse_dir)
    assert rows(warehouse["projects"]) == [("ab", None, None), ("cd", None, None)]
    assert rows(warehouse["rejected_refactoring_reports"]) == [("ab", 7)]
    assert rows(warehouse["rejected_smell_records"], "file_name", "record") == [
        ("DesignSmells.csv", "short")
    ]

    loading.autopopulate_warehouse(
        spark,
        write_two_project_exports(tmp_path / "second", SECOND),
        warehouse_dir,
        "CD",
        60,
    )
    assert rows(warehouse["git_commit_release"], "commit_hash", "version") == [
        ("a", "v1"),
        ("b", "v1"),
        ("z", "1"),
    ]
    assert warehouse["git_commit_jira"].count() == 2


def write_config_file(folder, **settings) -> str:
    path = folder / "run.json"
    path.write_text(
        json.dumps(
            {"action": "generate", "tables": ["GIT_COMMITS", "projects"]} | settings
        )
    )
    return str(path)


@pytest.mark.parametrize(
    "fault",
    [
        {"action": "drop"},
        {"tables": ["commits"]},
        {"tables": []},
        {"projects": ["ab", "stray"]},
        {"typo": 1},
    ],
)
def test_invalid_config_is_rejected_before_any_write(spark, tmp_path, fault):
    source_dir = write_two_project_exports(tmp_path / "exports", INITIAL_COMMITS)
    with pytest.raises(ValueError):
        populating.run_config(
            spark,
            source_dir,
            write_config_file(tmp_path, **fault),
            str(tmp_path / "warehouse"),
        )
    assert not (tmp_path / "warehouse").exists()


def test_yaml_config_accepts_long_form_aliases(tmp_path):
    pytest.importorskip("yaml")
    path = tmp_path / "run.yaml"
    path.write_text(
        "database_action: LOAD\nprojects_to_process: [ab]\ntargeted_tables: [GIT_COMMIT_VERSION]\n"
    )
    assert RunConfig.from_file(str(path)) == RunConfig(
        "load", ("git_commit_release",), ["ab"]
    )


def test_generate_only_stages_and_load_reads_only_latest_extracts(
    spark, tmp_path, warehouse_dir
):
    def run_with_config(source_dir, timestamp=None, **settings):
        progress_df = populating.run_config(
            spark,
            source_dir,
            write_config_file(tmp_path, **settings),
            warehouse_dir,
            stamp=timestamp,
        )
        return rows(progress_df.where("table_name = 'git_commits'").drop("table_name"))

    first_dir = write_two_project_exports(tmp_path / "first", INITIAL_COMMITS)
    second_dir = write_two_project_exports(tmp_path / "second", SECOND)
    warehouse = Warehouse(spark, warehouse_dir)
    assert run_with_config(first_dir, "2024-01-01_00-00-00") == [
        ("ab", 2, 0),
        ("cd", 1, 0),
    ]
    assert warehouse.table_names() == []
    assert run_with_config(first_dir, action="LOAD", projects=["ab"]) == [("ab", 2, 2)]
    assert rows(warehouse["projects"], "project_name") == [("ab",)]

    assert run_with_config(second_dir, "2024-02-01_00-00-00", projects=["ab"]) == [
        ("ab", 0, 2)
    ]
    assert run_with_config(second_dir, action="load") == [("ab", 0, 0), ("cd", 1, 1)]
    assert rows(warehouse["git_commits"], "commit_hash") == [("c",)]


def test_tables_are_derived_once_and_extracts_are_scanned_once_per_load(
    spark, tmp_path
):
    source_dir = write_two_project_exports(
        tmp_path, INITIAL_COMMITS * 2 + [commit("nameless", 1, project=None)]
    )
    with written_plans() as plans:
        progress_df = populating.populate_by_config(spark, source_dir)
    assert rows(progress_df) == [
        ("ab", "git_commit_release", 2, 2),
        ("ab", "git_commits", 2, 2),
        ("ab", "static_metrics", 0, 0),
        ("cd", "git_commit_release", 0, 0),
        ("cd", "git_commits", 1, 1),
        ("cd", "static_metrics", 0, 0),
    ]
    assert (
        n_scans(plans, "file_measures.parquet")
        == n_scans(plans, "tag_logs.parquet")
        == 1
    )
    assert n_scans(plans, "kind=GIT_COMMITS/") == 2
    assert not any("/staging/" in path for path in progress_df.inputFiles())


def test_extracts_without_valid_records_clear_projects_and_rejects_count_as_staged(
    spark, tmp_path, warehouse_dir
):
    source_dir = write_two_project_exports(tmp_path / "exports", [])
    staging_dir = tmp_path / "staging"
    config_path = write_config_file(
        tmp_path, action="load", tables=["git_commit_jira", "git_commit_release"]
    )
    staging_dir.mkdir()
    (staging_dir / "cd_GIT_COMMIT_VERSION_2020-01-01_00-00-00.csv").write_text(
        "cd,c,,v1"
    )

    def stage_and_load(year: int, **content_by_project: str) -> list[tuple]:
        for project, content in content_by_project.items():
            (
                staging_dir / f"{project}_GIT_COMMIT_JIRA_{year}-01-01_00-00-00.csv"
            ).write_text(content)
        return rows(
            populating.run_config(
                spark, source_dir, config_path, warehouse_dir, str(staging_dir)
            )
        )

    # The truncated record and the blank extracts are synthetic test data.
    assert stage_and_load(2021, ab="AB-1,a\nAB-1,a\ncut", cd="CD-1,c") == [
        ("ab", "git_commit_jira", 3, 2),
        ("ab", "git_commit_release", 0, 0),
        ("cd", "git_commit_jira", 1, 1),
        ("cd", "git_commit_release", 1, 1),
    ]
    assert rows(
        Warehouse(spark, warehouse_dir)["rejected_extract_records"], "record"
    ) == [("cut",)]
    assert [row[2:] for row in stage_and_load(2022, ab="", cd="\n\n")] == [
        (0, 0),
        (0, 0),
        (0, 0),
        (1, 1),
    ]
    assert Warehouse(spark, warehouse_dir)["rejected_extract_records"].isEmpty()
