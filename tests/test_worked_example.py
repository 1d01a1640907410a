"""Test jobs against hand-computed results for one small project.

Commits 1 to 3 belong to v1, 4 and 5 to v2, and 6 to v3.
AB-1 is referenced by commits 1 and 4, AB-2 by 4, AB-3 by 5, and AB-4 by 6.
"""

import json
import re

import pytest

from codestrata.cli import discover_jobs
from codestrata.operators.columns import expand_count_lists
from codestrata.plans import dataset, features, generating
from codestrata.plans.tables import DerivedTables
from codestrata.sources.warehouse import Warehouse
from tests.building import (
    make_change,
    commit,
    issue,
    n_scans,
    rows,
    make_tag_log,
    write_exports,
    written_plans,
)

P, Q = "s/java/org/p", "s/java/org/q"
A, B = f"{P}/A.java", f"{Q}/B.java"


def make_smell_report(version: str, *records: str) -> dict:
    metadata = {
        "project_name": "ab",
        "version": version,
        "source_root": "s/java",
        "file_name": "DesignSmells.csv",
    }
    return metadata | {
        "content": "Package,Smell,Cause\n"
        + "".join(f"org.{record},x\n" for record in records)
    }


def make_refactoring_commit(sha: str, *refactorings: tuple[str, str]) -> dict:
    entries = [
        {"type": kind, "leftSideLocations": [{"filePath": path}]}
        for kind, path in refactorings
    ]
    return {"sha1": sha, "refactorings": entries}


REFACTORING_COMMITS = [
    make_refactoring_commit("1", ("Extract Method", A)),
    make_refactoring_commit("4", ("Extract Method", A), ("Rename Package", B)),
    make_refactoring_commit("6", ("Move Class", B)),
]
PROJECT_EXPORTS = {
    "project_declarations": [{"declaration_id": 1, "project_name": "AB"}],
    "tag_logs": [("ab", make_tag_log(("v1", "2", 2), ("v2", "4", 4), ("v3", "6", 6)))],
    "commit_records": [
        *[commit("1", 1, "AB-1", author="ann")] * 2,
        commit("2", 2, author="ann"),
        commit("3", 3, author="bo"),
        commit("4", 4, "AB-1 AB-2", author="ann"),
        commit("5", 5, "AB-3"),
        commit("6", 6, "AB-4", author="bo", parents=["unknown"]),
    ],
    "tracker_issues": [
        issue(f"AB-{n}", effort)
        for n, effort in enumerate([600, 1200, 0, 3000, 60, None], 1)
    ],
    "modified_files": [
        make_change("1", 1, A, A, diff="+a\n+b\n-c", complexity=2),
        make_change("4", 1, A, A, diff="-void f() {\n+void f(int a) {", complexity=5),
        make_change("4", 2, B, B, diff="-x", complexity=7),
        make_change("5", 1, "README", "README", diff="+r"),
        make_change("6", 1, B, B, complexity=1),
    ],
    "refactoring_reports": [(1, "ab", json.dumps({"commits": REFACTORING_COMMITS}))],
    "smell_reports": [
        make_smell_report("v1", "p,Long Method", "p,Long Method"),
        make_smell_report("v2", "p,Long Method", "q,Magic Number"),
        make_smell_report("v3", "q,Magic Number", "q,Magic Number"),
    ],
    "file_measures": [
        ("ab", "v1", f"/x/ab/{A}", 10, 2, 30),
        ("ab", "v2", f"/x/ab/{A}", 20, 5, 50),
        ("ab", "v2", f"/x/ab/{B}", 4, 1, 8),
    ],
}
EXPECTED_RESULTS = {
    "integrity_audit": [
        ("repeated_commits", 1),
        ("unknown_parents", 1),
        ("unmeasured_smell_packages", 1),
    ],
    "dataset_funnel": [(6, 4, 6, 4, 3, 3, 2)],
    "package_effort": [
        (P, "v1", 1, 200, 2, 10, 20),
        (P, "v2", 2, 800, 1, 20, 40),
        (Q, "v2", 2, 800, 1, 4, 200),
        (Q, "v3", 1, 3000, 2, None, None),
    ],
    "package_metric_changes": [
        (P, "v2", "v1", "kept", 0, 10, 3),
        (Q, "v2", "v1", "added", 1, 4, 1),
    ],
    "effort_by_refactoring_type": [
        ("extract_method", 3, 2, 900, 900),
        ("move_class", 1, 1, 3000, 3000),
        ("rename_package", 2, 2, 900, 900),
    ],
    "release_summary": [
        ("v1", 1, 3, 2, 1, 2, 1, 1),
        ("v2", 2, 2, 1, 3, 2, 2, 2),
        ("v3", 3, 1, 1, 1, 0, 0, 1),
    ],
    "file_hotspots": [(1, A, 2, 5, 10), (2, B, 2, 1, 2)],
    "smell_lifetimes": [
        (P, "long_method", "v1", "v2", 2, "v3"),
        (Q, "magic_number", "v2", "v3", 2, None),
    ],
    "refactoring_smell_effect": [
        ("(none)", 1, 1, 0, -1),
        ("extract_method", 1, 1, 0, -1),
        ("move_class", 1, 0, 1, 1),
        ("rename_package", 1, 0, 1, 1),
    ],
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("example"), **PROJECT_EXPORTS)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report(spark, source, name):
    assert (
        rows(discover_jobs()[name](spark, source).drop("project_name"))
        == EXPECTED_RESULTS[name]
    )


def test_package_version_dataset(spark, source):
    result_df = expand_count_lists(features.package_version_dataset(spark, source))
    assert rows(
        result_df,
        "package",
        "version",
        "pkg_loc",
        "extract_method",
        "move_class",
        "long_method",
    ) == [
        (P, "v1", 10, 1, 0, 2),
        (P, "v2", 20, 2, 0, 1),
        (Q, "v2", 4, 0, 0, 0),
        (Q, "v3", 0, 0, 1, 0),
    ]


def test_selected_features_in_wide_format(spark, source):
    result_df = dataset.selected_features(spark, source, wide=True)
    assert len(result_df.columns) == 4 + 66
    expected = [("AB-1", 34, 2, 3), ("AB-2", 24, 1, 1)]
    assert (
        rows(result_df, "issue_key", "pkg_loc", "extract_method", "long_method")
        == expected
    )


def test_prepare_datasets_covers_all_option_combinations(spark, source, warehouse_dir):
    result_df = dataset.prepare_datasets(spark, source, warehouse_dir)
    assert rows(result_df.groupBy("outlier_mode").count()) == [
        ("near_max", 4),
        ("none", 6),
        ("p95", 4),
    ]
    assert rows(
        result_df.where("outlier_mode = 'none'"), "n_classes", *result_df.columns[4:]
    ) == [
        (3, 600, "Low", "Low", "Low"),
        (3, 1200, "Medium", "Low", "Medium"),
        (3, 3000, "High", "High", "High"),
        (5, 600, "Very Low", "Very Low", "Medium"),
        (5, 1200, "Medium", "Low", "Medium"),
        (5, 3000, "Very High", "Very High", "Medium"),
    ]
    assert len(Warehouse(spark, warehouse_dir)["prepared_datasets"].columns) == 8 + 124
    with pytest.raises(ValueError):
        dataset.prepare_datasets(spark, source, class_counts=[4])


def test_features_with_interval_versions_and_custom_vocabularies(
    spark, source, tmp_path, warehouse_dir
):
    config_path = tmp_path / "features.json"
    warehouse = Warehouse(spark, warehouse_dir)
    config_path.write_text(json.dumps({"version_style": "weekly"}))
    with pytest.raises(ValueError):
        features.features_by_config(spark, source, str(config_path), warehouse_dir)
    assert not warehouse.table_names()

    vocabularies = {"refactorings": ["Rename Package"], "smells": ["Long Method"]}
    config_path.write_text(
        json.dumps({"version_style": "intervals", "interval_days": 2} | vocabularies)
    )
    result_df = features.features_by_config(
        spark, source, str(config_path), warehouse_dir
    )
    assert rows(result_df.drop("project_name")) == [
        (P, "1", 1, 1, [0]),
        (P, "2", 2, 2, [0]),
        (Q, "2", 2, 2, [2]),
    ]
    assert rows(warehouse["issue_refactorings"], "rename_package") == [(0,), (1,), (1,)]
    assert rows(warehouse["package_smells"], "long_method") == [(0,), (0,), (1,), (2,)]


def test_generated_results_backfill_missing_external_reports(
    spark, tmp_path, warehouse_dir
):
    v1_exports = {
        name: PROJECT_EXPORTS[name][:1] for name in ("smell_reports", "file_measures")
    }
    java_files = [
        ("ab", version, A, "class A extends B {\npublic int open;\n}")
        for version in ("v1", "v2")
    ]
    source = write_exports(
        tmp_path / "in",
        **PROJECT_EXPORTS
        | v1_exports
        | {"refactoring_reports": [], "source_files": java_files},
    )
    for project in (None, "AB"):
        result_df = expand_count_lists(
            generating.generate_and_load(spark, source, warehouse_dir, project)
        )
        assert rows(
            result_df,
            "issue_key",
            "pkg_loc",
            "deficient_encapsulation",
            "add_parameter",
            "n_ruled_smells",
        ) == [
            ("AB-1", 10 + 3, 1, 1, 2 + 1),
            ("AB-2", 3, 1, 1, 1),
            ("AB-4", 0, 0, 0, 0),
            ("AB-5", 0, 0, 0, 0),
        ]


def test_each_analysis_scans_its_export_once(spark, tmp_path):
    source = write_exports(
        tmp_path, **PROJECT_EXPORTS | {"source_files": [("ab", "v1", A, "class A { }")]}
    )
    with written_plans() as plans:
        generating.generate_and_load(spark, source)
    # One scan each to detect refactorings and to map issues to packages.
    assert n_scans(plans, "modified_files.parquet") == 2
    # One scan each to list snapshots, compute their metrics and detect smells.
    assert n_scans(plans, "source_files.parquet") == 3


def test_features_scan_changes_once_despite_duplicate_and_edge_case_rows(
    spark, tmp_path
):
    edge_cases = [
        make_change("4", 3, None, "New.java", diff="+added"),
        make_change("4", 4, "Old.java", None, diff="-deleted"),
        make_change("4", 5, None, None),
        make_change("2", 1, A, A, diff="+unlinked"),
        make_change(None, 1, A, A, diff="+no commit"),
        make_change("1", 1, A, A, project=None, diff="+no project"),
    ]
    source = write_exports(
        tmp_path,
        **PROJECT_EXPORTS
        | {"modified_files": (PROJECT_EXPORTS["modified_files"] + edge_cases) * 2},
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    with written_plans() as plans:
        result_df = dataset.build_refactored_issues(DerivedTables(session, source))
    assert rows(
        result_df,
        "issue_key",
        "commits_loc_added",
        "commits_loc_removed",
        "n_commits",
        "pkg_loc",
    ) == [
        ("AB-1", 4, 3, 4, 10 + 20 + 4),
        ("AB-2", 2, 2, 3, 20 + 4),
        ("AB-4", 0, 0, 1, 0),
    ]
    assert n_scans(plans, "modified_files.parquet") == 1
    assert not any("modified_files.parquet" in path for path in result_df.inputFiles())
    shuffled_columns = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", "".join(plans))
    assert shuffled_columns and "diff#" not in " ".join(shuffled_columns)
