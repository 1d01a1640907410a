"""Test method matching and refactoring detection against known cases and a brute-force reference. All Java code is synthetic."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from codestrata.detectors.signatures import detect_signature_changes
from codestrata.detectors.variables import detect_variable_changes
from codestrata.operators.method_pairs import MethodPairs
from codestrata.plans import features, loading
from codestrata.plans.revisions import derive_refactorings
from codestrata.schemas import EXPORT_SCHEMAS
from codestrata.sources import records
from codestrata.sources.exports import Exports
from codestrata.sources.warehouse import Warehouse
from codestrata.vocabulary import REFACTORING_TYPES
from tests.building import commit as commit_record
from tests.building import make_df, issue, make_revision, rows, write_exports
from tests.plain_java import (
    method_pairs,
    classify_move_or_rename,
    detect_signature_refactorings,
    similarity,
    detect_variable_refactorings,
)
from tests.planted_java import EXTRACTION_CASES, RESTRUCTURING_CASES, as_file_revisions

METHOD_BODY = "{ open(); read(); close(); }"

# Maps each commit to its files, as (type name, members before, members after), and its expected refactorings.
REFACTORING_CASES = {
    "rename": (
        [("A", f"void f() {METHOD_BODY}", f"void g() {METHOD_BODY}")],
        {"rename_method"},
    ),
    "move": (
        [("A", f"void f() {METHOD_BODY}", ""), ("B", "", f"void f() {METHOD_BODY}")],
        {"move_method"},
    ),
    "move and rename": (
        [("A", f"void f() {METHOD_BODY}", ""), ("B", "", f"void g() {METHOD_BODY}")],
        {"move_and_rename_method"},
    ),
    "pull up": (
        [
            ("A extends p.B<C>", f"void f() {METHOD_BODY}", ""),
            ("B", "", f"void f() {METHOD_BODY}"),
        ],
        {"pull_up_method"},
    ),
    "push down": (
        [
            ("B", f"void f() {METHOD_BODY}", ""),
            ("A implements I, B", "", f"void f() {METHOD_BODY}"),
        ],
        {"push_down_method"},
    ),
    "copy": (
        [
            (
                "A",
                f"void f() {METHOD_BODY}",
                f"void f() {METHOD_BODY} void g() {METHOD_BODY}",
            )
        ],
        set(),
    ),
    "unrelated": (
        [("A", f"void f() {METHOD_BODY}", "void g() { open(); read(); write(); }")],
        set(),
    ),
    "comments": (
        [("A", "void f(int a) { g(a); }", "void f(int a /* b */) {\n g(a); // }\n }")],
        set(),
    ),
    "overloads": (
        [
            (
                "A",
                "void f(T a) { x(); } void f() { y(); }",
                "void f() { x(); } void f(T a) { y(); }",
            )
        ],
        set(),
    ),
    "split parameter": (
        [("A", "void f(P p) { g(p); }", "void f(X x, Y y) { g(x, y); }")],
        {"split_parameter p x,y"},
    ),
    "merge variable": (
        [
            (
                "A",
                "void f() { int x = 1; int y = 2; g(x, y); }",
                "void f() { P p = at(); g(p); }",
            )
        ],
        {"merge_variable x,y p"},
    ),
    "rename attribute": (
        [
            (
                "A",
                "int[] a; void f() { g(a); } void h() { a++; }",
                "int[] b; void f() { g(b); } void h() { b++; }",
            )
        ],
        {"rename_attribute a b"},
    ),
    "parameterize": (
        [
            (
                "A",
                "int n; void f() { int m = 3; g(m, n); }",
                "int n; void f(int m, int n) { g(m, n); }",
            )
        ],
        {"parameterize_variable m m", "parameterize_attribute n n"},
    ),
    "to attribute": (
        [
            (
                "A",
                "void f() { List<T> m = h(); g(m); }",
                "List<T> m; void f() { m = h(); g(m); }",
            )
        ],
        {"replace_variable_with_attribute m m"},
    ),
    "to variable": (
        [("A", "T m; void f() { m = h(); g(m); }", "void f() { T m = h(); g(m); }")],
        {"replace_attribute_with_variable m m"},
    ),
    "splits": (
        [
            (
                "A",
                "T a; void f() { T v; g(a); h(v); }",
                "T b; T c; void f() { X w = 1; Y x = 2; g(b, c); h(w, x); }",
            )
        ],
        {"split_attribute a b,c", "split_variable v w,x"},
    ),
    "merges": (
        [
            (
                "A",
                "T b; T c; void f(T x, T y) { g(b, c); h(0, x, y); }",
                "T a; void f(P p) { g(a); h(0, p); }",
            )
        ],
        {"merge_attribute b,c a", "merge_parameter x,y p"},
    ),
    "several to several": (
        [
            (
                "A",
                "void f(int a, int b) { g(a, b); }",
                "void f(int c, int d) { g(c, d); }",
            )
        ],
        {
            "add_parameter c",
            "add_parameter d",
            "remove_parameter a",
            "remove_parameter b",
        },
    ),
    "parameters": (
        [
            (
                "A",
                "void f(Map<K, V> m, int a, int b) { }",
                "void f(final Map<K, V> m, long b, int a) { }",
            )
        ],
        {"change_parameter_type b", "reorder_parameter"},
    ),
    "header": (
        [
            (
                "A",
                '@Old({"}", ";"}) int f() throws E { }',
                "@p.New(a = @In) public long f() throws E, p.F { }",
            )
        ],
        {
            *(
                "add_method_annotation p.New",
                "remove_method_annotation Old",
                "add_thrown_exception_type p.F",
            ),
            *("change_method_access_modifier", "change_return_type"),
        },
    ),
    "modifiers": (
        [("A", "@Test(a = 1) void f() { }", "@Test(a = 2) static final void f() { }")],
        set(),
    ),
}

BARE = "T a; T f() { T v = 0; }"
ADORNED = "@X static T a; final T f() throws E { @X final T v = 0; }"
ANNOTATION_AND_MODIFIER_KINDS = [
    *(
        f"{element}_{aspect}"
        for element in ("attribute", "variable")
        for aspect in ("annotation", "modifier")
    ),
    *("method_modifier", "thrown_exception_type"),
]

# Cases in the same format for the refactoring table, which also compares declarations.
DECLARATION_CASES = {
    "modifiers": (
        REFACTORING_CASES["modifiers"][0],
        ["add_method_modifier", "add_method_modifier", "modify_method_annotation"],
    ),
    "parameters": (
        REFACTORING_CASES["parameters"][0],
        {*REFACTORING_CASES["parameters"][1], "add_parameter_modifier"},
    ),
    "parameter prefixes": (
        [
            (
                "A",
                "void f(@Old int a, final T... b) { }",
                "void f(@New final int a, T... b) { }",
            )
        ],
        {
            f"{action}_parameter_{aspect}"
            for action in ("add", "remove")
            for aspect in ("annotation", "modifier")
        },
    ),
    "arguments": (
        [
            (
                "A",
                *(
                    f"@X({arg}) class B {{ @X({arg}) T a; @X({arg}) T f() {{ @X({arg}) T v = 0; }} }}"
                    for arg in (1, '")"')
                ),
            )
        ],
        {
            f"modify_{element}_annotation"
            for element in ("class", "attribute", "method", "variable")
        },
    ),
    "parameter arguments": (
        [("A", "void f(@Size(1) int a) { }", "void f(@Size(2) int a) { }")],
        {"modify_parameter_annotation"},
    ),
    "class": (
        [("A", "@Old class B { }", "@p.New class B { }")],
        {"add_class_annotation", "remove_class_annotation"},
    ),
    "exception": (
        [("A", "void f() throws E, F { }", "void f() throws F, p.G { }")],
        {"change_thrown_exception_type"},
    ),
    "encapsulate": (
        [("A", "int size;", "private int size; int getSize() { return size; }")],
        {"encapsulate_attribute", "change_attribute_access_modifier"},
    ),
    "far": (
        [("A", "int limit = 7; int n;", ""), ("B", "", "int most = 7; int m;")],
        {"move_and_rename_attribute"},
    ),
    "replace": (
        [("A", "T a; T b; void f() { g(a); }", "T b; void f() { g(b); }")],
        {"replace_attribute"},
    ),
    "types": (
        [
            (
                "A",
                "Map<K, V> a; void f() { int v; }",
                "Map<K, W> a; void f() { long v; }",
            )
        ],
        {"change_attribute_type", "change_variable_type"},
    ),
    "adorned": (
        [("A", BARE, ADORNED)],
        {f"add_{kind}" for kind in ANNOTATION_AND_MODIFIER_KINDS},
    ),
    "stripped": (
        [("A", ADORNED, BARE)],
        {f"remove_{kind}" for kind in ANNOTATION_AND_MODIFIER_KINDS},
    ),
    "names": (
        [
            (
                "A",
                "void f(T p) { T v = 0; g(p); h(v); }",
                "void f(T q) { T w = 0; g(q); h(w); }",
            )
        ],
        {"rename_parameter", "rename_variable"},
    ),
    "layout": (
        [
            (
                "A",
                '@X(a = "b") final int n = 1;',
                '@X( a="b" )\n/* @Y */ final int n = 2;',
            )
        ],
        set(),
    ),
}


def as_revisions(cases: dict) -> list[dict]:
    return [
        make_revision(
            commit,
            file_no,
            *[f"p/{header[0]}.java"] * 2,
            *(f"class {header} {{ {body} }}" for body in class_bodies),
        )
        for commit, (files, _) in cases.items()
        for file_no, (header, *class_bodies) in enumerate(files)
    ]


def make_synthetic_revisions() -> list[dict]:
    case_revisions = as_revisions(REFACTORING_CASES)
    large_class_bodies = [
        " ".join(f"void {prefix}{i}() {METHOD_BODY}" for i in range(300))
        for prefix in "fg"
    ]
    class_template = "class {0} {{ {0}() {{ start(); }} void f() {{ }} }}"
    return [
        *case_revisions,
        *case_revisions[:3],
        make_revision(
            "renamed type",
            0,
            "src\\A.java",
            "src/B.java",
            class_template.format("A"),
            class_template.format("B"),
        ),
        make_revision(
            "renamed file",
            0,
            "A.java",
            "B.java",
            class_template.format("A"),
            class_template.format("A"),
        ),
        make_revision("odd", 0, None, "A.java", None, "class A { void f() { if (x) {"),
        make_revision("odd", 1, "B.java", "B.java", "", "void loose() { }"),
        *as_revisions({"crowd": ([("A", *large_class_bodies)], None)}),
    ]


@pytest.fixture(scope="module")
def revisions(small_dir) -> list[dict]:
    return (
        make_synthetic_revisions()
        + pq.read_table(f"{small_dir}/file_revisions.parquet").to_pylist()
    )


@pytest.fixture(scope="module")
def found(spark, revisions) -> dict[str, list[tuple]]:
    pairs = MethodPairs(
        records.deduplicate_revisions(
            make_df(spark, EXPORT_SCHEMAS["file_revisions"], revisions)
        )
    )
    variable_changes_df = detect_variable_changes(pairs.edited)
    signature_changes_df = detect_signature_changes(pairs.edited, variable_changes_df)
    return {
        "matches": rows(pairs.matches()),
        "variables": rows(variable_changes_df),
        "signatures": rows(signature_changes_df),
    }


@pytest.fixture(scope="module")
def all_pairs(revisions) -> list[tuple]:
    return method_pairs(revisions)


@pytest.mark.parametrize("commit", REFACTORING_CASES)
def test_detects_exactly_the_expected_refactorings(found, commit):
    labels = [row[-1:] for row in found["matches"] if row[1] == commit and row[-1]]
    labels += [
        row[4:] for row in found["variables"] + found["signatures"] if row[1] == commit
    ]
    assert sorted(" ".join(label).strip() for label in labels) == sorted(
        REFACTORING_CASES[commit][1]
    )


@pytest.mark.parametrize(
    "commit, constructor", [("renamed type", "B"), ("renamed file", "A")]
)
def test_file_rename_is_not_reported_as_method_move(found, commit, constructor):
    pairs = [row[6:] for row in found["matches"] if row[1] == commit]
    assert pairs == [("A", constructor, 1, None), ("f", "f", 0, None)]


def test_method_pairs_match_brute_force_reference(found, all_pairs):
    expected = [
        (
            *commit,
            *old.id,
            *new.id,
            old.name,
            new.name,
            similarity(old, new),
            classify_move_or_rename(old, new),
        )
        for commit, old, new in all_pairs
    ]
    assert Counter(found["matches"]) == Counter(expected)


def test_variable_refactorings_match_reference(found, all_pairs):
    expected = {
        (*key, old.id[0], *change)
        for key, old, new in all_pairs
        for change in detect_variable_refactorings(old, new)
    }
    assert found["variables"] == sorted(expected)


def test_signature_refactorings_match_reference(found, all_pairs):
    expected = [
        (*key, *old.id, *change)
        for key, old, new in all_pairs
        for change in detect_signature_refactorings(old, new)
    ]
    assert found["signatures"] == sorted(expected)


def test_issue_features_from_file_revisions_cover_all_refactoring_types(
    spark, tmp_path, warehouse_dir
):
    full_source_cases = {
        f"whole {name}": case
        for name, case in (EXTRACTION_CASES | RESTRUCTURING_CASES).items()
    }
    # The moved class is the last one in its directory, so the move also counts as a package change.
    full_source_cases["whole class moved"] = (
        RESTRUCTURING_CASES["class moved"][0],
        ["move_class", "change_package"],
    )
    cases = REFACTORING_CASES | DECLARATION_CASES | full_source_cases
    source_dir = write_exports(
        tmp_path / "exports",
        file_revisions=as_revisions(REFACTORING_CASES | DECLARATION_CASES)
        + as_file_revisions(full_source_cases),
        commit_records=[
            commit_record(name, i, f"AB-{i}") for i, name in enumerate(cases)
        ],
        tracker_issues=[issue(f"AB-{i}", 600) for i in range(len(cases))],
    )
    loading.load_commit_issue_links(spark, source_dir, warehouse_dir)
    Warehouse(spark, warehouse_dir).history("jira_issues").overwrite(
        Exports(spark, source_dir)["tracker_issues"]
    )
    refactorings_df = derive_refactorings(
        spark, source_dir, warehouse_dir, as_history=True
    )
    assert (
        "far",
        "Move And Rename Attribute",
        "most for limit",
        "p/A.java",
        "p",
    ) in rows(refactorings_df.drop("project_name"))

    counts_by_issue = dict(
        rows(
            features.issue_refactorings(spark, warehouse_dir),
            "issue_key",
            "refactoring_counts",
        )
    )
    counts_by_case = {
        name: +Counter(dict(zip(REFACTORING_TYPES, counts_by_issue.get(f"AB-{i}", ()))))
        for i, name in enumerate(cases)
    }
    assert counts_by_case == {
        name: Counter(label.split()[0] for label in labels)
        for name, (_, labels) in cases.items()
    }
    assert set(sum(counts_by_case.values(), Counter())) == set(REFACTORING_TYPES)
