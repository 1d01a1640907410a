"""Test statement smells, clones and dependencies on handwritten cases and against a pure-Python reference.

All Java code is synthetic.
"""

import random
from collections import defaultdict
from functools import cache

import pytest

from codestrata.detectors.statements import statement_smells
from codestrata.operators.clones import detect_code_clones
from codestrata.operators.dependencies import type_dependencies
from codestrata.runtime import materialize
from codestrata.schemas import EXPORT_SCHEMAS
from codestrata.sources.exports import Exports
from tests import plain_java
from tests.building import make_df, rows

JAVA_FRAGMENTS = [
    *(
        "void f(int a) {",
        "g() throws E, p.F {",
        "class A {",
        "enum B implements C, q.D {",
        "class C extends A {",
    ),
    *(
        "}",
        "}",
        "}",
        "{",
        ";",
        "(",
        ")",
        "if (",
        "while (a && (b || c) && d)",
        "&&",
        "||",
        "switch (x) {",
        "switch",
    ),
    *(
        "default:",
        "new A() {",
        "A.class",
        "p.B.size",
        "x.C",
        "D",
        "7",
        "0",
        "1.5",
        '"9 { ;"',
        "'}'",
        '"unclosed',
    ),
    *(
        "// 8 }\n",
        "/* 8\n { */",
        "\n",
        "\r\n",
        "é" * 30,
        "𝒳" * 29,
        "call(" + "argument, " * 14 + "last);",
    ),
]


def sources(spark, files: dict[str, str | None], version: str = "1"):
    return make_df(
        spark,
        EXPORT_SCHEMAS["source_files"],
        [("ab", version, path, content) for path, content in files.items()],
    )


@pytest.fixture(scope="module")
def files(spark, small_dir):
    """Return the sample snapshots plus fuzzed files of random fragments, whose brackets may be unbalanced."""
    rng = random.Random(0)
    headers = [
        "",
        "package p;",
        "package q; import p.*;",
        "package q; import p.A; import static p.B;",
    ]
    fuzzed = [
        (
            "ab",
            str(i % 40),
            f"F{i}.java",
            " ".join([rng.choice(headers), *rng.choices(JAVA_FRAGMENTS, k=70)]),
        )
        for i in range(200)
    ]
    fuzzed += [
        ("ab", "0", f"copy/{path}", content) for _, _, path, content in fuzzed[:1]
    ]
    fuzzed += [
        ("ab", "0", "Null.java", None),
        ("ab", "0", "Empty.JAVA", ""),
        ("ab", "0", "A.txt", fuzzed[0][3]),
    ]
    return materialize(
        Exports(spark, small_dir)
        .all_sources()
        .union(make_df(spark, EXPORT_SCHEMAS["source_files"], fuzzed))
    )


@pytest.fixture(scope="module")
def snapshots(files) -> dict[tuple, dict[str, plain_java.ParsedSource]]:
    sources_by_snapshot = defaultdict(dict)
    parse = cache(plain_java.ParsedSource)
    for project, version, path, content in rows(files):
        if path.lower().endswith(".java"):
            sources_by_snapshot[project, version][path] = parse(content)
    return sources_by_snapshot


def test_statement_smells_match_reference(files, snapshots):
    expected = [
        (*key, path, *finding)
        for key, snapshot in snapshots.items()
        for path, source in snapshot.items()
        for finding in plain_java.detect_statement_smells(source)
    ]
    assert len({row[4] for row in expected}) == 5
    assert rows(statement_smells(files)) == sorted(expected)


@pytest.mark.parametrize("size", [30, 4])
def test_clones_match_reference(files, snapshots, size):
    expected = [
        (*key, *clone)
        for key, snapshot in snapshots.items()
        for clone in plain_java.detect_clones(snapshot, size)
    ]
    assert expected and rows(detect_code_clones(files, size)) == sorted(expected)


def test_dependencies_match_reference(files, snapshots):
    expected = [
        (*key, *row)
        for key, snapshot in snapshots.items()
        for row in plain_java.compute_dependency_metrics(snapshot)
    ]
    assert max(row[-1] for row in expected) > 2
    assert rows(type_dependencies(files)) == sorted(expected)


def test_smell_is_attributed_to_innermost_method_and_correct_line(spark):
    content = """class A { int outside = 42;
        void outer() {
            run(new Task() { void inner() { wait(5, 6); } });
            /* 7
            */ if
            (a && (b || c) && d) { log("8"); }
            switch (a) { case X: switch (b) { default: } }
        } }"""
    actual = rows(
        statement_smells(sources(spark, {"A.java": content})),
        "line_no",
        "method_name",
        "smell",
    )
    assert actual == [
        (3, "inner", "magic_number"),
        (5, "outer", "complex_conditional"),
        (7, "outer", "missing_default"),
    ]


def test_clones_ignore_formatting_but_require_same_literals_and_snapshot(spark):
    files = {
        "A.java": 'class A { void f() { x(); say("a", b); } }',
        "B.java": 'class B { void g() {\n say ( "a" , /* c */\n b ) ; } }',
        "C.java": 'class C { void h() { say("c", b); } }',
    }
    sources_df = sources(spark, files).union(
        sources(spark, {"C.java": files["C.java"]}, version="2")
    )
    actual = rows(
        detect_code_clones(sources_df, 6),
        "path",
        "first_token",
        "n_tokens",
        "first_line",
        "last_line",
        "n_places",
    )
    assert actual == [("A.java", 5, 7, 1, 1, 2), ("B.java", 1, 7, 2, 3, 2)]


def test_dependencies_count_only_references_in_own_code(spark):
    files = {
        "A.java": 'package p; import q.D; class A { B b; class In { q.C.X c; } String s = "D"; /* D */ }',
        "B.java": "package p; class B extends q.C { int n = other.D; }",
        "C.java": "package q; import p.*; class C { A a; C self; } class D { }",
    }
    actual = rows(
        type_dependencies(sources(spark, files)),
        "full_name",
        "fan_in",
        "fan_out",
        "cycle_size",
    )
    assert actual == [
        ("p.A", 1, 1, 3),
        ("p.B", 1, 1, 3),
        ("p.In", 0, 1, 1),
        ("q.C", 2, 1, 3),
        ("q.D", 0, 0, 1),
    ]
