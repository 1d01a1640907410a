"""The detectors report exactly the expected smells and refactorings. All Java code here is synthetic."""

from collections import defaultdict

import pytest

from codestrata.detectors import packages, refactorings, smells
from codestrata.plans import detecting, snapshots
from codestrata.schemas import EXPORT_SCHEMAS
from codestrata.sources import refactoring_reports
from codestrata.sources.warehouse import Warehouse
from codestrata.vocabulary import (
    ARCHITECTURAL_REFACTORINGS,
    REFACTORING_TYPES,
    SMELL_TYPES,
)
from tests.building import (
    make_change,
    commit,
    make_df,
    rows,
    stopping_before,
    make_tag_log,
    write_exports,
)


def many(template: str, n: int) -> str:
    return "\n".join(
        template.replace("#", str(i)).replace("+1", str(i + 1)) for i in range(n)
    )


# Method bodies keyed by the smell they contain.
SMELLY_BODIES = {
    None: 'if (a && b) { s = "7 catch (e) {}"; } final int size = 42; switch (k) { case 1: x = 0; default: }',
    "Complex Conditional": "while (a && b || c && d) { step(); }",
    "Complex Method": many("if (a#) { step(); }", 7),
    "Empty Catch Clause": "try { step(); } catch (E e) { /* ignored */ }",
    "Long Identifier": "int theNumberOfBucketsThatAreStillOpenNow = 0;",
    "Long Method": many("step#();", 100),
    "Magic Number": "submit(new Task() { public void run() { wait(2.5); } });",
    "Long Statement": f"call({', '.join(['argument'] * 15)});",
    "Missing Default": "switch (a) { case 0: switch (b) { default: step(); } }",
}

# Maps each smell to (affected types or packages, source with one "<package> <declaration>" line per type).
SMELLY_SOURCE_ROOTS = {
    "Abstract Function Call From Constructor": (
        "A",
        "p abstract class A { A() { this.f(); } abstract void f(); }",
    ),
    "Long Parameter List": (
        "A",
        "p class A { void f(A a, A b, A c, A d, A e) {} }\np class B { void f(M<A, A, A, A> a, A b) {} }",
    ),
    "Broken Hierarchy": (
        "B",
        "p class A { void f() {} }\np class B extends A { void g() {} }\np class C extends A { void f() {} }",
    ),
    "Broken Modularization": (
        "A",
        "p class A { int a; int b; int c; int d = f(); List<A> e; }\np class B { int a; }",
    ),
    "Cyclic Hierarchy": ("A", "p class A { B child; }\np class B extends A {}"),
    "Cyclically-dependent Modularization": (
        "A B",
        "p import org.q.B; class A { B b; }\nq import org.p.*; class B { A a; C c; }\nq class C {}",
    ),
    "Deep Hierarchy": ("T6", "p class T0 {}\n" + many("p class T+1 extends T# {}", 6)),
    "Deficient Encapsulation": (
        "A",
        "p class A { public int a; }\np class B { public static final int B = 1; }",
    ),
    "Feature Envy": (
        "A",
        "p class A { int n; void f(M<K, V> m, O o) { n = o.a() + o.b() + o.c() + o.d + o.e(); } }"
        "\np class B { int k; int m; int n; void f(O o) { k = o.a() + o.b(); m = o.c() + o.d; this.n = o.e(); } }"
        "\np class C { void f(O o, O q) { g(o.a(), o.a(), o.b(), o.c(), q.d(), q.e(), x.o.f(), x.o.g()); } }",
    ),
    "Missing Hierarchy": (
        "A",
        "p class A { void f() { switch (x.getType()) { case P: p(); case Q: case R: q(); } } }"
        "\np class B { void f() { switch (day) { case P: p(); case Q: case R: q(); } } }"
        "\np class C { void f() { switch (kind) { case P: switch (day) { case Q: case R: q(); } } } }",
    ),
    "Multifaceted Abstraction": (
        "A",
        "\n".join(
            f"p class {name} {{ "
            + many(f"int x#; void f#() {{ g({used_fields}); }}", 7).replace("\n", "")
            + " }"
            for name, used_fields in [
                ("A", "x#, other.x0, other.x1, other.x2"),
                ("B", "x#, x0, this.x1, x2"),
            ]
        ),
    ),
    "Unfactored Hierarchy": (
        "A",
        many(
            "p class T# extends A { void f() { a(); b(); } }\np class U# extends B { void f() { a(); b#(); } }",
            2,
        )
        + "\np class A {}\np class B {}",
    ),
    "Scattered Functionality": (
        "org.p org.q",
        many("u import org.p.A; import org.q.B; import org.r.C; class T# {}", 5)
        + "\np class A {}\nq class B {}\nr class C {}\nv import org.r.C; class V {}",
    ),
    "Hub-like Modularization": (
        "A",
        many("p class T# { A a; }", 20)
        + "\np class A { "
        + many("T# t#;", 20).replace("\n", "")
        + " }",
    ),
    "Imperative Abstraction": (
        "A",
        "p class A { public void f() {"
        + "\\nstep();" * 50
        + "} }\np class B { public void f() {} }",
    ),
    "Insufficient Modularization": (
        "A",
        "p class A { " + many("public void f#() {}", 20).replace("\n", "") + " }",
    ),
    "Multipath Hierarchy": (
        "C",
        "p interface A {}\np class B implements A {}\np class C extends B implements A {}",
    ),
    "Unnecessary Abstraction": (
        "A",
        "p class A { int a; }\np interface B { void f(); }",
    ),
    "Unutilized Abstraction": ("A", "p class A { B b; }\np class B { /* A */ }"),
    "Duplicate Abstraction": ("A A", "p class A {}\nq class A {}\nq class B {}"),
    "Duplicate Code": (
        "T0 T1",
        many(
            "p class T# { void f#() { a(); b(); c(); d(); e(); } void g() { a(); } }", 2
        )
        + "\np class U { void f() { b(); a(); c(); d(); e(); } }",
    ),
    "Rebellious Hierarchy": (
        "A",
        "p class A extends B { void f() { throw new UnsupportedOperationException(); } }",
    ),
    "Unexploited Encapsulation": (
        "A",
        "p class A { void f() { " + "if (x instanceof T) { g(); } " * 3 + "} }",
    ),
    "Wide Hierarchy": ("A", "p class A {}\n" + many("p class T# extends A {}", 10)),
    "Ambiguous Interface": (
        "org.p",
        "p class A { public void f() {} }\n" + many("p class T# {}", 4),
    ),
    "Cyclic Dependency": (
        "org.p org.q",
        "p import org.q.B; class A {}\nq class B {}\nq import org.p.A; class C {}\nr import org.p.A; class D {}",
    ),
    "Dense Structure": (
        "org.p3",
        many(
            "p# " + many("import org.p#.T#;", 4).replace("\n", "") + " class T# {}", 4
        ),
    ),
    "Feature Concentration": (
        "org.p",
        "p class A { B b; }\np class B {}\np class C { D d; }\np class D {}",
    ),
    "God Component": ("org.p", many("p class T# {}", 31) + "\nq class A {}"),
    "Unstable Dependency": (
        "org.p",
        many("u# import org.p.A; class U {}", 2)
        + "\np import org.q.B; class A {}\nq import org.r.C; class B {}\nr class C {}",
    ),
}


@pytest.fixture(scope="module")
def detected(spark):
    """Return the detected smells grouped by version, with each example isolated in its own version."""
    files = [
        (
            "ab",
            str(smell),
            "src/java/org/p/A.java",
            f"class A {{ void f() {{\n{body}\n}} }}",
        )
        for smell, body in SMELLY_BODIES.items()
    ]
    for smell, (_, lines) in SMELLY_SOURCE_ROOTS.items():
        for file_no, line in enumerate(lines.splitlines()):
            package, code = line.replace("\\n", "\n").split(" ", 1)
            files.append(
                (
                    "ab",
                    smell,
                    f"src/java/org/{package}/F{file_no}.java",
                    f"package org.{package}; {code}",
                )
            )
    smells_by_version = defaultdict(list)
    for row in (
        smells.detect_smells(make_df(spark, EXPORT_SCHEMAS["source_files"], files))
        .where("smell IS NOT NULL")
        .collect()
    ):
        smells_by_version[row.version].append(row)
    return smells_by_version


def test_smells_are_attributed_to_declaring_type(spark):
    code = """package org.p; interface First {}
        class Second { static class Nested { void m(A a, A b, A c, A d, A e) {} } public int open; void ok() {} }"""
    smells_df = smells.detect_smells(
        make_df(
            spark,
            EXPORT_SCHEMAS["source_files"],
            [("ab", "1", "s/java/org/p/A.java", code)],
        )
    )
    assert rows(
        smells_df.where("smell IN ('Deficient Encapsulation', 'Long Parameter List')"),
        "type_name",
        "smell",
    ) == [
        ("Nested", "Long Parameter List"),
        ("Second", "Deficient Encapsulation"),
    ]


def test_every_label_has_a_feature_column():
    for detector, vocabulary in (
        (smells, SMELL_TYPES),
        (refactorings, REFACTORING_TYPES),
    ):
        rules = [
            rule
            for name, rule_set in vars(detector).items()
            if name.endswith("_RULES")
            for rule in rule_set
        ]
        assert len(rules) > 30
        assert {rule.label.lower().replace(" ", "_") for rule in rules} <= set(
            vocabulary
        )


def test_every_smell_type_has_a_rule():
    assert smells.DETECTED == set(SMELL_TYPES)


def test_every_smell_rule_has_an_example():
    rules = (
        *smells.IMPLEMENTATION_RULES,
        *smells.DESIGN_RULES,
        *smells.ARCHITECTURE_RULES,
    )
    assert {None, *(rule.label for rule in rules)} == {
        *SMELLY_BODIES,
        *SMELLY_SOURCE_ROOTS,
    }


@pytest.mark.parametrize("smell", SMELLY_BODIES)
def test_detects_only_expected_method_smell(detected, smell):
    actual = [
        (row.method_name, row.smell)
        for row in detected[str(smell)]
        if row.level == "Implementation"
    ]
    assert actual == ([("f", smell)] if smell else [])


@pytest.mark.parametrize("smell", SMELLY_SOURCE_ROOTS)
def test_detects_smell_only_at_expected_locations(detected, smell):
    locations = sorted(
        row.type_name or row.java_package
        for row in detected[smell]
        if row.smell == smell
    )
    assert locations == SMELLY_SOURCE_ROOTS[smell][0].split()


PROJECT_DECLARATIONS = [
    {"declaration_id": 1, "project_name": "AB", "omit_versions": [None, "skip"]}
]


def write_snapshot_exports(export_dir, content: str) -> str:
    versions = ["1", "2", "3", "4", "skip"]
    return write_exports(
        export_dir,
        project_declarations=PROJECT_DECLARATIONS,
        tag_logs=[("ab", make_tag_log(*((version, "h", 1) for version in versions)))],
        source_files=[
            ("ab", version, "src\\java\\org\\p\\A.java", content)
            for version in [*versions, "untagged"]
        ],
    )


def test_walk_versions_resumes_without_recomputing_completed_versions(
    spark, tmp_path, warehouse_dir
):
    with stopping_before("/snapshot_metrics_finished/", after=1):
        snapshots.walk_versions(
            spark,
            write_snapshot_exports(tmp_path / "first", "a"),
            warehouse_dir,
            versions_per_step=2,
        )
    completed = {
        version
        for (version,) in rows(
            Warehouse(spark, warehouse_dir)["snapshot_metrics_finished"], "version"
        )
    }
    assert 0 < len(completed) < 4

    resumed_df = snapshots.walk_versions(
        spark, write_snapshot_exports(tmp_path / "second", "a b"), warehouse_dir
    )
    assert rows(resumed_df, "version", "pkg_tokens") == [
        (version, 1 if version in completed else 2) for version in "1234"
    ]


def test_smell_reports_are_staged_once_and_mapped_to_package_directories(
    spark, tmp_path, warehouse_dir
):
    detecting.generate_smell_reports(
        spark,
        write_snapshot_exports(
            tmp_path / "first", "class A extends B { public int a; }"
        ),
        warehouse_dir,
    )
    rerun_df = detecting.generate_smell_reports(
        spark, write_snapshot_exports(tmp_path / "second", ""), warehouse_dir
    )
    assert rows(rerun_df, "version", "package", "smell") == [
        (v, "src/java/org/p", "Deficient Encapsulation") for v in "1234"
    ]
    assert Warehouse(spark, warehouse_dir)["generated_smell_reports"].count() == 4 * 3


# Single-file diffs mapped to their expected refactorings.
DIFF_CASES = {
    "-x = 1;\n+x = 2;\n+// int a = f();\n-int a = f();\n int b = f();": [],
    "-void f(int a) {\n+void f(int a, Map<K, V> b) {": ["Add Parameter"],
    "-void f(int a, int b) {\n+void f() {": ["Remove Parameter"] * 2,
    "-void f(int a, long b) {\n+void f(long b, int a) {": ["Reorder Parameter"],
    "-void f(int a) {\n+void f(int b) {": ["Rename Parameter"],
    "-void f(int a) {\n+long f(List<T> a) {": [
        "Change Parameter Type",
        "Change Return Type",
    ],
    "-void f() throws A {\n+private static void f() throws B {": [
        "Add Method Modifier",
        "Add Thrown Exception Type",
        "Change Method Access Modifier",
        "Remove Thrown Exception Type",
    ],
    "-  void f() {\r\n+  @Override\r\n+  void f() {\r\n": ["Add Method Annotation"],
    "-public int size() {\n+public int count() {": ["Rename Method"],
    "-private int a;\n+private int b;": ["Rename Attribute"],
    "-public final int a;\n+private long a;": [
        "Change Attribute Access Modifier",
        "Change Attribute Type",
        "Remove Attribute Modifier",
    ],
    "-int a = f();\n-use(a);\n+int total = f();\n+use(total);": ["Rename Variable"],
    "-int a = f();\n+long a = f();": ["Change Variable Type"],
    " class A {\n-  int count;\n+  long count;": ["Change Attribute Type"],
    " }\n-static int a = 1;\n+static long a = 1;\n void f() {": [
        "Change Attribute Type"
    ],
    " class A {\n int a;\n void f() {\n-int a;\n+long a;\n }": ["Change Variable Type"],
    "-int a;\n+long a;\n }\n private int b;": ["Change Variable Type"],
    "-use(a + b);\n+int sum = a + b;\n+use(sum);": ["Extract Variable"],
    "-int sum = a + b;\n-use(sum);\n+use(a + b);": ["Inline Variable"],
    "-out.flush();\n+finish();\n@@ -9 +9 @@\n+void finish() {\n+out.flush();\n+}": [
        "Extract Method"
    ],
    "-int twice() {\n-return n * 2;\n-}\n-use(twice());\n+use(n * 2);": [
        "Inline Method"
    ],
    "-void a() {\n-void b() {\n+void c() {": [],
    "-void openSocket() {\n-log();\n-open();\n-}\n+void printReport() {\n+log();\n+print();\n+}": [],
    "-void openSocket() {\n-open();\n+void printReport() {\n+print();\n }": [],
    "-void openSocket() {}\n+void printReport() {}": [],
    "-void a() {\n-if (x) { y(); }\n-z();\n-}\n+void b() {\n+if (x) {\n+y(); }\n+z();\n+}": [
        "Rename Method"
    ],
    "-void a() {\n+void b() {\n same();\n }\n-x = 1;\n+x = 2;": ["Rename Method"],
    "-log();\n-open();\n+finish();\n@@ -9 +9 @@\n+void finish() {\n+log();\n+close();\n+}": [],
    "-log();\n-open();\n+start();\n@@ -9 +9 @@\n+void start() {\n+log();\n+open();\n+}": [
        "Extract Method"
    ],
}
RENAME_CASES = {
    "s/java/p/B.java": "Rename Class",
    "s/java/q/A.java": "Move Class",
    "s/java/q/B.java": "Move And Rename Class",
    "t/java/p/A.java": "Move Source Folder",
}


def test_detects_only_expected_refactorings(spark):
    changes = [
        make_change(
            diff, 1, "A.java", "A.java", diff=f"--- a\n+++ b\n@@ -1 +1 @@\n{diff}"
        )
        for diff in DIFF_CASES
    ]
    changes += [make_change(path, 1, "s/java/p/A.java", path) for path in RENAME_CASES]
    changes += [
        make_change("t/java/p/A.java", 2, "s/java/q/B.java", "t/java/q/B.java"),
        make_change(
            "move", 1, "A.java", "A.java", diff="-private int n;\n-void f(int a) {"
        ),
        make_change(
            "move", 2, None, "B.java", diff="+private int n;\n+void f(int a) {"
        ),
        make_change("plain field", 1, "A.java", "A.java", diff=" class A {\n-int n;"),
        make_change(
            "plain field", 2, "B.java", "B.java", diff="+int n;\n public int m;"
        ),
        make_change("no class", 1, "p/package-info.java", "q/package-info.java"),
        make_change("no class", 2, "a/module-info.java", "b/module-info.java"),
        make_change(
            "up",
            1,
            "A.java",
            "A.java",
            diff=" class A extends B {\n-void f() {\n-g();\n-}",
        ),
        make_change("up", 2, "B.java", "B.java", diff="+void f() {\n+g();\n+}"),
        make_change("renaming", 1, "A.java", "A.java", diff="-void f() {\n-g();\n-}"),
        make_change("renaming", 2, "B.java", "B.java", diff="+void h() {\n+g();\n+}"),
        make_change("unrelated", 1, "A.java", "A.java", diff="-void f() {\n-g();\n-}"),
        make_change(
            "unrelated", 2, "B.java", "B.java", diff="+void f() {\n+other();\n+}"
        ),
    ]
    refactorings_df = refactorings.detect_refactorings(
        make_df(spark, EXPORT_SCHEMAS["modified_files"], changes)
    )
    expected = [
        (diff, label) for diff, labels in DIFF_CASES.items() for label in labels
    ] + list(RENAME_CASES.items())
    expected += [
        ("move", "Move Attribute"),
        ("move", "Move Method"),
        ("move", "Extract Class"),
    ]
    expected += [
        ("up", "Pull Up Method"),
        ("renaming", "Move And Rename Method"),
        ("plain field", "Move Attribute"),
    ]
    assert rows(refactorings_df, "commit_hash", "refactoring_type") == sorted(expected)


def test_detects_cross_file_extractions(spark):
    method_diff = "+void tidy() {\n+flush();\n+close();\n+}"
    interface_diff = "+public interface B {\n+void f();\n+}"
    method_cases = {
        "extracted": ("-flush();\n-close();\n+B.tidy();", method_diff),
        "inlined": ("+flush();\n+close();\n-B.tidy();", method_diff.replace("+", "-")),
        "never called": ("-flush();\n-close();", method_diff),
        "other body": ("-flush();\n-open();\n+B.tidy();", method_diff),
        "moved": (method_diff.replace("+", "-") + "\n+B.tidy();", method_diff),
    }
    interface_cases = {
        "adopted": "-public class A extends C {\n+public class A extends C implements D, B {",
        "had it before": "-class A implements B {\n+final class A implements B {",
        "type argument": "-class A {\n+class A implements List<B> {",
    }
    changes = [
        make_change(name, file_no, path, path, diff=diff)
        for name, diffs in method_cases.items()
        for file_no, (path, diff) in enumerate(zip(["A.java", "B.java"], diffs))
    ]
    for name, diff in interface_cases.items():
        changes += [
            make_change(name, 1, "A.java", "A.java", diff=diff),
            make_change(name, 2, None, "B.java", diff=interface_diff),
        ]
    refactorings_df = refactorings.detect_refactorings(
        make_df(spark, EXPORT_SCHEMAS["modified_files"], changes * 2)
    )
    assert rows(
        refactorings_df, "commit_hash", "refactoring_type", "refactoring_path"
    ) == [
        ("adopted", "Extract Interface", "A.java"),
        ("extracted", "Extract And Move Method", "A.java"),
        ("inlined", "Move And Inline Method", "B.java"),
        ("moved", "Move Method", "A.java"),
    ]


# Commit histories, as (old, new) path pairs per commit. Package p/q initially contains classes A and B.
PACKAGE_HISTORIES = {
    "renamed": [[("p/q/A", "p/r/A"), ("p/q/B", "p/r/B")], [(None, "p/q/Later")]],
    "moved": [[("p/q/A", "x/y/A"), ("p/q/B", "x/y/B"), (None, "p/q/package-info")]],
    "split": [[("p/q/A", "p/r/A"), ("p/q/B", "p/s/B")]],
    "in two steps": [[("p/q/A", "p/r/A")], [("p/q/B", "p/r/B")]],
    "one stays for now": [[("p/q/A", "p/r/A")], [("p/q/B", None)]],
    "an older one stays": [
        [("p/q/A", "p/r/A"), ("p/q/B", "p/r/B")],
        [("p/q/Old", "p/q/Old")],
    ],
    "refilled at once": [[("p/q/A", "p/r/A"), ("p/q/B", "p/r/B"), (None, "p/q/C")]],
    "other source root": [[("p/q/A", "t/java/p/q/A"), ("p/q/B", "t/java/p/q/B")]],
    "deleted": [[("p/q/A", None), ("p/q/B", None), (None, None)]],
}


def test_package_refactoring_is_attributed_to_commit_that_empties_package(spark):
    changes = [
        make_change(
            str(seq),
            file_no,
            *(path and f"s/java/{path}.java" for path in path_pair),
            project,
        )
        for project, history in PACKAGE_HISTORIES.items()
        for seq, path_pairs in enumerate([[(None, "p/q/A"), (None, "p/q/B")], *history])
        for file_no, path_pair in enumerate(path_pairs)
    ]
    commit_order = [
        (project, str(seq), seq) for project in PACKAGE_HISTORIES for seq in range(3)
    ]
    refactorings_df = packages.package_refactorings(
        make_df(spark, EXPORT_SCHEMAS["modified_files"], changes * 2),
        make_df(
            spark,
            "project_name string, commit_hash string, commit_seq bigint",
            commit_order,
        ),
    )
    assert rows(
        refactorings_df, "project_name", "commit_hash", "label", "explanation"
    ) == [
        ("in two steps", "2", "Change Package", "s/java/p/q renamed to s/java/p/r"),
        ("moved", "1", "Change Package", "s/java/p/q moved to s/java/x/y"),
        ("renamed", "1", "Change Package", "s/java/p/q renamed to s/java/p/r"),
        ("split", "1", "Change Package", "s/java/p/q split into s/java/p/r and others"),
    ]
    assert refactorings.DETECTED_FEATURES >= set(ARCHITECTURAL_REFACTORINGS) & set(
        REFACTORING_TYPES
    )


def test_preexisting_class_is_inferred_from_earliest_change_only(spark):
    path_a, path_b, moved_path = (
        f"s/java/{name}.java" for name in ("p/A", "p/B", "q/A")
    )
    history = {
        "2": (None, path_b),
        "3": (path_b, path_b),
        "4": (path_b, None),
        "5": (path_a, moved_path),
        "6": (None, None),
    }
    first_edits = {
        "no other edit": {},
        "edit before": {"1": (path_b, path_b)},
        "edit of unknown order": {"?": (path_b, path_b)},
    }
    changes = [
        make_change(sha, 1, *path_pair, project)
        for project, first_edit in first_edits.items()
        for sha, path_pair in (history | first_edit).items()
    ]
    commit_order = [
        (project, sha, int(sha) if sha.isdigit() else None)
        for project in first_edits
        for sha in "?123456"
    ]
    refactorings_df = refactorings.detect_refactorings(
        make_df(spark, EXPORT_SCHEMAS["modified_files"], changes * 2),
        make_df(
            spark,
            "project_name string, commit_hash string, commit_seq bigint",
            commit_order,
        ),
    )
    assert rows(refactorings_df, "project_name", "commit_hash", "refactoring_type") == [
        ("edit before", "5", "Move Class"),
        ("edit of unknown order", "5", "Move Class"),
        ("no other edit", "5", "Change Package"),
        ("no other edit", "5", "Move Class"),
    ]


def test_java_suffix_without_extension_marks_source_root_but_is_not_analysed(spark):
    contents_by_path = {
        "s/java/org/p/Notjava": "class N { }",
        "s/java/x/A.java": "class A { }",
        "s/java/x/B.java": None,
        None: "",
    }
    smells_df = smells.detect_smells(
        make_df(
            spark,
            EXPORT_SCHEMAS["source_files"],
            [("ab", "1", *file) for file in contents_by_path.items()],
        )
    )
    assert set(rows(smells_df, "source_root", "type_name")) == {
        ("s/java/", None),
        ("s/java/", "A"),
    }


def test_refactoring_reports_cover_main_branch_of_declared_projects(
    spark, tmp_path, warehouse_dir
):
    commits = [commit(str(i), i) for i in range(1200)] + [
        commit("side", 1, in_main_branch=False),
        commit("0", 1, project="cd"),
    ]
    renames = [
        make_change(sha, 1, "p/A.java", "p/B.java", project)
        for project, sha in [("ab", "0"), ("ab", "side"), ("cd", "0")]
    ]
    source_dir = write_exports(
        tmp_path,
        project_declarations=PROJECT_DECLARATIONS,
        commit_records=commits,
        modified_files=renames * 2,
    )
    refactorings_df = detecting.generate_refactoring_reports(
        spark, source_dir, warehouse_dir
    )
    assert rows(
        refactorings_df, "project_name", "commit_hash", "refactoring_type", "package"
    ) == [("ab", "0", "Rename Class", "p")]
    reports_df = Warehouse(spark, warehouse_dir)["generated_refactoring_reports"]
    assert reports_df.count() == 3
    assert rows(
        refactoring_reports.compute_coverage(refactoring_reports.parse(reports_df))
    ) == [("ab", 1200, 1199, 1, 0)]
