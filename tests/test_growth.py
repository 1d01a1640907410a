"""Scalability tests: task count, not task size, must grow with input, and nothing is recomputed. All data is synthetic."""

import random
import re
import uuid
from unittest import mock

import pytest

from codestrata import runtime
from codestrata.detectors import outline
from codestrata.detectors.extractions import extractions
from codestrata.detectors.signatures import detect_signature_changes
from codestrata.detectors.statements import statement_smells
from codestrata.detectors.variables import detect_variable_changes
from codestrata.detectors.whole_texts import detect_whole_text_refactorings
from codestrata.operators import (
    clones,
    declarations,
    dependencies,
    graph_blocks,
    graphs,
    hierarchy,
    matching,
    syntax,
)
from codestrata.operators.method_pairs import MethodPairs
from codestrata.operators.type_pairs import type_pairs
from codestrata.plans import dataset, modelling, resuming
from codestrata.schemas import EXPORT_SCHEMAS
from codestrata.sources import exports
from codestrata.sources.warehouse import Warehouse
from tests.building import make_df, make_revision, rows, write_exports

N_FILES = 24


def code(index: int) -> str:
    return f"class T{index} extends T0 {{ void f(int p) {{ int a = 1; run(a, 7); }} void g() {{ }} }}"


@pytest.fixture
def files(spark):
    return make_df(
        spark,
        EXPORT_SCHEMAS["source_files"],
        [("ab", "1", f"T{n}.java", code(n)) for n in range(N_FILES)],
    )


@pytest.fixture
def revised(spark):
    """Return a factory for revisions that replace a substring in every file."""

    def build_revisions(old: str, new: str):
        edits = [
            (n, f"T{n}.java", f"T{n}.java", code(n), code(n).replace(old, new))
            for n in range(N_FILES)
        ]
        return make_df(
            spark,
            EXPORT_SCHEMAS["file_revisions"],
            [make_revision("h", *edit) for edit in edits],
        )

    return build_revisions


@pytest.fixture
def in_small_tasks(spark, monkeypatch):
    """Return a helper that collects an operator's rows at 1/23 of the code per task and asserts a stage has 23 tasks."""

    def run_operator(operator, input_df, *columns: str) -> list[tuple]:
        sources = {
            value
            for row in rows(input_df)
            for value in row
            if str(value).startswith("class ")
        }
        monkeypatch.setattr(
            syntax,
            "CODE_BYTES_PER_TASK",
            sum(map(len, sources)) // 23 + 1,
            raising=False,
        )
        job_group = uuid.uuid4().hex
        tracker = spark.sparkContext.statusTracker()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            result_rows = rows(operator(input_df), *columns)
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = [
            tracker.getStageInfo(stage_id)
            for job in jobs
            if job
            for stage_id in job.stageIds
        ]
        assert 23 in {stage.numTasks for stage in stages if stage}
        return result_rows

    return run_operator


@pytest.fixture
def steps(capsys):
    """Return a helper that lists the node names in a DataFrame's physical plan, in reverse execution order."""

    def get_plan_nodes(df) -> list[str]:
        df.explain()
        return re.findall(
            r"(?m)^[ :]*[+:]- (?:\*\(\d+\) )?!?(\w+)", capsys.readouterr().out
        )

    return get_plan_nodes


@pytest.fixture
def stored(monkeypatch):
    """Capture the intermediate DataFrames materialized during the test."""
    materialized_dfs = []
    original_stored = runtime._stored
    monkeypatch.setattr(
        runtime,
        "_stored",
        lambda *args: materialized_dfs.append(original_stored(*args))
        or materialized_dfs[-1],
    )
    return materialized_dfs


def test_statement_smell_tasks_scale_with_code_size(files, in_small_tasks):
    assert (
        in_small_tasks(statement_smells, files, "method_name", "smell")
        == [("f", "magic_number")] * N_FILES
    )


def test_dependency_tasks_scale_with_code_size(files, in_small_tasks):
    actual = in_small_tasks(dependencies.type_dependencies, files, "fan_in", "fan_out")
    assert actual == [(0, 1)] * (N_FILES - 1) + [(N_FILES - 1, 0)]


def test_method_change_tasks_scale_with_code_size(revised, in_small_tasks):
    actual = in_small_tasks(
        declarations.method_changes,
        revised("run", "if (p) run"),
        "ccn_before",
        "ccn_after",
    )
    assert actual == [(1, 2)] * N_FILES


def test_long_history_iteratively_joins_only_block_boundaries(spark, monkeypatch):
    monkeypatch.setattr(graph_blocks, "EDGES_PER_BLOCK", 500)
    edge_rows = [("ab", n, n, n - offset) for n in range(2, 2000) for offset in (1, 2)]
    edges_df = make_df(
        spark, "graph string, seq int, source int, target int", edge_rows
    )
    seeds_df = make_df(
        spark, "graph string, node int, label int", [("ab", 700, 1), ("ab", 1900, 2)]
    )
    with mock.patch.object(
        graphs, "lowest_reaching", wraps=graphs.lowest_reaching
    ) as search_spy:
        actual = rows(
            graph_blocks.lowest_reaching(edges_df, seeds_df, ["graph"], ["seq"])
        )
    assert actual == [("ab", n, 1 if n <= 700 else 2) for n in range(1901)]
    assert search_spy.call_args.args[0].count() < len(edge_rows) / 10


def test_labels_are_independent_of_block_partitioning(spark, monkeypatch):
    monkeypatch.setattr(graph_blocks, "EDGES_PER_BLOCK", 40)
    rng = random.Random(1)
    edge_rows = [
        (graph, rng.randrange(9), rng.randrange(80), rng.randrange(80))
        for graph in "ab"
        for _ in range(120)
    ]
    seed_rows = [
        (graph, rng.randrange(90), label) for graph in "abc" for label in range(12)
    ]
    expected = {}
    for graph, node, label in seed_rows:
        stack = [node]
        while stack:
            if (graph, node := stack.pop()) not in expected:
                expected[graph, node] = label
                stack += [
                    target
                    for edge_graph, _, source, target in edge_rows
                    if (edge_graph, source) == (graph, node)
                ]
    edges_df = make_df(
        spark, "graph string, seq int, source int, target int", edge_rows
    )
    seeds_df = make_df(spark, "graph string, node int, label int", seed_rows)
    actual = rows(graph_blocks.lowest_reaching(edges_df, seeds_df, ["graph"], ["seq"]))
    assert actual == sorted((*node, label) for node, label in expected.items())


def test_method_metric_tasks_scale_with_code_size(files, in_small_tasks):
    actual = in_small_tasks(declarations.methods, files, "method_name", "n_parameters")
    assert actual == [("f", 1)] * N_FILES + [("g", 0)] * N_FILES


def test_detectors_share_one_tokenization_pass(spark, revised):
    commits_df = make_df(
        spark,
        "project_name string, commit_hash string, commit_seq bigint",
        [("ab", "h", 1)],
    )
    with mock.patch.object(syntax, "tokenized", wraps=syntax.tokenized) as tokenize_spy:
        result_df = detect_whole_text_refactorings(
            revised("void g()", "static void g(int q)"), commits_df
        )
    assert rows(result_df.groupBy("refactoring_type").count()) == [
        ("Add Method Modifier", 24),
        ("Add Parameter", 24),
    ]
    assert tokenize_spy.call_count == 1


def test_hierarchy_tasks_scale_with_code_size(files, in_small_tasks):
    actual = in_small_tasks(
        lambda df: hierarchy.build_type_hierarchy(declarations.types(df)),
        files,
        "depth",
    )
    assert actual == [(0,)] + [(1,)] * (N_FILES - 1)


def test_type_metric_tasks_scale_with_code_size(files, in_small_tasks):
    assert (
        in_small_tasks(declarations.types, files, "supertypes", "n_methods")
        == [(["T0"], 2)] * N_FILES
    )


def test_extraction_tasks_scale_with_code_size(revised, in_small_tasks):
    def detect_extractions(revisions_df):
        method_pairs = MethodPairs(revisions_df)
        return extractions(method_pairs.edited, method_pairs.unpaired)

    revisions_df = revised("run(a, 7); }", "h(a); } void h(int b) { run(b, 7); }")
    assert (
        in_small_tasks(detect_extractions, revisions_df, "refactoring_type", "name")
        == [("extract_method", "h")] * N_FILES
    )


def test_revision_type_tasks_scale_with_code_size(revised, in_small_tasks):
    actual = in_small_tasks(
        lambda df: MethodPairs(df).types(),
        revised("g()", "h()"),
        "is_new",
        "method_names",
    )
    assert actual == [(False, ["f", "g"])] * N_FILES + [(True, ["f", "h"])] * N_FILES


def test_signature_change_tasks_scale_with_code_size(revised, in_small_tasks):
    def detect_changes(revisions_df):
        edited_df = MethodPairs(revisions_df).edited
        return detect_signature_changes(edited_df, detect_variable_changes(edited_df))

    actual = in_small_tasks(
        detect_changes, revised("int p", "long p"), "refactoring_type", "subject"
    )
    assert actual == [("change_parameter_type", "p")] * N_FILES


def test_variable_change_tasks_scale_with_code_size(revised, in_small_tasks):
    revisions_df = revised("a = 1; run(a", "b = 1; run(b")
    actual = in_small_tasks(
        lambda df: detect_variable_changes(MethodPairs(df).edited),
        revisions_df,
        "refactoring_type",
    )
    assert actual == [("rename_variable",)] * N_FILES


def test_greedy_matching_runs_only_on_ambiguous_methods(revised):
    with mock.patch.object(
        matching, "greedy_pairs", wraps=matching.greedy_pairs
    ) as greedy_pairs_spy:
        matches_df = MethodPairs(
            revised("void g() { }", "void g(int q) { } void g() { }")
        ).matches()
    assert (
        rows(matches_df, "old_method_no", "new_method_no")
        == [(1, 1)] * N_FILES + [(2, 3)] * N_FILES
    )
    assert (
        sum(call.args[0].count() for call in greedy_pairs_spy.call_args_list)
        == 2 * N_FILES
    )


def test_training_before_scoring_computes_features_once(spark, tiny_dir, warehouse_dir):
    with mock.patch.object(
        dataset, "_with_all_features", wraps=dataset._with_all_features
    ) as features_spy:
        scores_df = modelling.score_issues(spark, tiny_dir, warehouse_dir=warehouse_dir)
    assert features_spy.call_count == 1
    columns = ("project_name", "issue_key", "class_value")
    held_out_rows = rows(
        Warehouse(spark, warehouse_dir).table("classifier_held_out").read(), *columns
    )
    assert held_out_rows and held_out_rows == rows(
        scores_df.where("class_value IS NOT NULL"), *columns
    )


def test_clone_detection_tasks_scale_with_window_count(
    files, in_small_tasks, monkeypatch
):
    monkeypatch.setattr(clones, "WINDOWS_PER_TASK", 6)
    with mock.patch.object(
        clones, "session_defaults", wraps=clones.session_defaults
    ) as session_defaults_spy:
        actual = in_small_tasks(
            lambda df: clones.detect_code_clones(df, 10), files, "n_tokens", "n_places"
        )
    assert actual == [(12, N_FILES)] * N_FILES
    assert list(session_defaults_spy.call_args.args[1].values()) == ["12"]


def test_method_metrics_avoid_window_functions(files, steps):
    methods_df = declarations.methods(files)
    assert "Generate" in steps(methods_df) and "Window" not in steps(methods_df)
    assert (
        rows(methods_df, "method_no", "type_no", "nloc", "ccn")
        == [(1, 1, 1, 1)] * N_FILES + [(2, 1, 1, 1)] * N_FILES
    )


def test_content_deduplication_sorts_only_after_shuffle(spark, steps):
    duplicates_df = make_df(
        spark, "content string", [(code(n % 3),) for n in range(300)]
    )
    deduplicated_df = syntax.deduplicate_contents(syntax.with_code_id(duplicates_df))
    plan_nodes = steps(deduplicated_df)
    assert plan_nodes.count("Exchange") == 1
    assert (
        "Sort" in plan_nodes
        and "Sort" not in plan_nodes[plan_nodes.index("Exchange") :]
    )
    assert rows(deduplicated_df, "content") == [(code(n),) for n in range(3)]


def test_analysis_batch_count_grows_logarithmically(spark, monkeypatch):
    monkeypatch.setattr(resuming, "UNITS_PER_STEP", 2)
    units_df = make_df(
        spark,
        "project_name string, version string",
        [(f"p{n:02}", "1") for n in range(13)],
    )
    batch_sizes = []

    def record_batch_size(batch_df):
        batch_sizes.append(batch_df.count())
        return batch_df

    assert rows(
        resuming.process_pending(
            Warehouse(spark), "copied", units_df, units_df, record_batch_size
        )
    ) == rows(units_df)
    assert batch_sizes == [2, 4, 7]


def test_hierarchy_partitions_scale_with_ancestor_count(files, monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 4)
    hierarchy_df = hierarchy.build_type_hierarchy(declarations.types(files))
    assert hierarchy_df.rdd.getNumPartitions() == 12
    assert rows(hierarchy_df, "n_children", "n_ancestors") == [(0, 1)] * (
        N_FILES - 1
    ) + [(N_FILES - 1, 0)]


def test_type_metrics_use_one_join_and_no_window_functions(files, steps):
    plan_nodes = steps(declarations.types(files))
    assert (
        "Window" not in plan_nodes
        and sum(node.endswith("Join") for node in plan_nodes) == 1
    )


def test_source_overlay_partitions_scale_with_input_size(spark, tmp_path, monkeypatch):
    truncated_rows = [("ab", "1", f"T{n}.java", "short") for n in range(3)]
    export_tables = exports.Exports(
        spark,
        write_exports(
            tmp_path,
            source_files=truncated_rows,
            full_sources=[(*truncated_rows[0][:3], "full")],
        ),
    )
    monkeypatch.setattr(
        exports,
        "STORED_BYTES_PER_TASK",
        export_tables.size_in_bytes("source_files") // 23,
        raising=False,
    )
    assert export_tables.all_sources().rdd.getNumPartitions() >= 23
    assert rows(export_tables.all_sources(), "content") == [
        ("full",),
        ("short",),
        ("short",),
    ]


def test_member_outline_avoids_shuffle_sort_and_window(spark, steps):
    source = """class A { int n; class In { void g() { } } void f(int p) { switch (p) { case 2: switch (n) { default: } }
try { run(new T() { void h() { } }); } catch (E e) { } } abstract void i(); void cut() { if (n) { n = 7;"""
    members_df = outline.members(
        outline.split_into_types(
            make_df(spark, "code_id string, code string", [("a", source)])
        )
    )
    assert "Generate" in steps(members_df) and not {"Exchange", "Sort", "Window"} & set(
        steps(members_df)
    )
    metric_columns = (
        "n_switches_without_default",
        "n_empty_catches",
        "n_used_fields",
        "n_fields",
        "abstract_methods",
    )
    assert rows(members_df, "method_name", *metric_columns) == [
        (None, 0, 0, 0, 0, []),
        (None, 0, 0, 0, 1, ["i"]),
        ("cut", 0, 0, 1, 0, []),
        ("f", 1, 1, 1, 0, []),
        ("g", 0, 0, 0, 0, []),
    ]


def test_types_with_unchanged_names_skip_joins(revised, stored):
    pairs_df = type_pairs(
        MethodPairs(
            revised("T0 extends T0 {", "T0 extends T0 { class Added { }")
        ).types()
    )
    name_pairs = rows(
        pairs_df.selectExpr("old.type_name AS old", "new.type_name AS new")
    )
    assert name_pairs == [
        (None, "Added"),
        *sorted((f"T{n}", f"T{n}") for n in range(N_FILES)),
    ]
    assert rows(stored[-1], "new.type_name") == [("Added",)]


def test_spans_are_computed_in_one_pass_over_tokens(spark, steps):
    source = "} class A { int n; void f() { new T() { void g() { int m; } }; } enum B { X; void h() {"
    spans_df = syntax.with_spans(
        syntax.tokenized(
            syntax.with_code_id(make_df(spark, "content string", [(source,)]))
        )
    )
    assert "Generate" in steps(spans_df) and not [
        node for node in steps(spans_df) if node.endswith(("Join", "Window"))
    ]
    methods_df = spans_df.selectExpr("tokens", "inline(methods)").selectExpr(
        "tokens[name_at]", "is_nested", "type_no"
    )
    assert rows(methods_df) == [("f", False, 1), ("g", True, None), ("h", False, 2)]
    assert rows(spans_df.selectExpr("inline(types)")) == [
        (1, 1, 3, 39, [5]),
        (2, 29, 31, 39, []),
    ]


def test_unchanged_methods_are_not_materialized_as_separate_rows(spark, stored):
    before = code(0).replace(
        "void g() { }", " ".join(f"void g{n}() {{ step{n}(); }}" for n in range(50))
    )
    revision = make_revision(
        "h",
        0,
        "T0.java",
        "T0.java",
        before,
        before.replace("a = 1; run(a", "b = 1; run(b"),
    )
    changes_df = detect_variable_changes(
        MethodPairs(make_df(spark, EXPORT_SCHEMAS["file_revisions"], [revision])).edited
    )
    assert rows(changes_df, "refactoring_type", "old_names", "new_names") == [
        ("rename_variable", "a", "b")
    ]
    assert max(df.count() for df in stored) == 2


def test_clone_windows_are_not_joined_to_files_or_materialized(files, stored):
    assert (
        rows(clones.detect_code_clones(files, 10), "n_tokens", "n_places")
        == [(12, N_FILES)] * N_FILES
    )
    assert {dtype for _, dtype in stored[0].dtypes if dtype.startswith("array")} == {
        "array<int>",
        "array<bigint>",
    }
