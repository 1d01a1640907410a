"""Check types, methods and inheritance against hand-computed values and a token scan. The Java code is synthetic."""

import re

import pytest

from codestrata.functions.java import normalize_code
from codestrata.operators import declarations, hierarchy
from codestrata.plans import snapshots
from codestrata.schemas import EXPORT_SCHEMAS, FILE_KEY
from codestrata.sources.exports import Exports
from tests.building import make_df, rows, write_exports

JAVA_SOURCE = """package a . b;
public class Outer<T extends Map<K, List<L<M<N>>>>> extends base . Base<T, U> implements I, J {
    public int one = 1, two; public int[] three = {1}; public Object call() { return Outer.class; }
    // class Commented { public int no; }
    abstract void bodiless();
    Outer(Map<K, V> m,
          int n) throws E {
        if (a && b) { run(new Task() { public void inner() { try { } catch (E e) { /* nothing */ } } }); }

        s = "} catch (E e) {}";
    }
    enum Nested { X; public int own; }
}
} void stray( ) { }
interface Cut { default void open() { while (x) {
    y = a ? b : c;
"""


def files(spark, *contents):
    return make_df(
        spark,
        EXPORT_SCHEMAS["source_files"],
        [("ab", "1", f"{n:02}.java", text) for n, text in enumerate(contents)],
    )


def test_types_match_expected_values(spark):
    assert rows(
        declarations.types(files(spark, JAVA_SOURCE, None, "")).drop(
            *FILE_KEY, "imports"
        )
    ) == [
        (1, "a.b", "Outer", "class", ["base.Base", "I", "J"], 2, 2),
        (2, "a.b", "Nested", "enum", [], 0, 1),
        (3, "a.b", "Cut", "interface", [], 1, 0),
    ]


def test_methods_match_expected_values(spark):
    assert rows(
        declarations.methods(files(spark, JAVA_SOURCE, None, "")).drop(*FILE_KEY)
    ) == [
        (1, "call", 1, "Outer", 0, 1, 1, 0),
        (2, "Outer", 1, "Outer", 2, 5, 4, 1),
        (3, "inner", 1, "Outer", 0, 1, 2, 1),
        (4, "stray", None, None, 0, 1, 1, 0),
        (5, "open", 3, "Cut", 0, 2, 3, 0),
    ]


def test_methods_match_reference_token_scan(spark, small_dir):
    sources_df = Exports(spark, small_dir).all_sources().where("path ILIKE '%.java'")
    expected = []
    for *file_key, code in rows(
        sources_df.select(*FILE_KEY, normalize_code("content"))
    ):
        tokens, stack, methods = re.findall(r"[\w$]+|&&|\|\||\S", code), [], []
        for pos, token in enumerate(tokens):
            if token == "{":
                preceding_text = " ".join(tokens[max(pos - 200, 0) : pos])
                type_match = re.search(
                    r"(?<!\. )\b(?:class|interface|enum) ([\w$]+)[^{};]*$",
                    preceding_text,
                )
                method_match = re.search(
                    r"(?<!\bnew)(?<!\.) ([\w$]+) \([^()]*\)(?: throws[\w$., ]*)?$",
                    preceding_text,
                )
                stack.append(
                    {
                        "type": (
                            type_match[1]
                            if type_match
                            else stack[-1]["type"] if stack else None
                        ),
                        "ccn": 1,
                    }
                )
                if (
                    method_match
                    and method_match[1]
                    not in "if for while switch catch try synchronized".split()
                ):
                    methods.append((method_match[1], stack[-1]))
            elif token == "}":
                del stack[-1:]
            elif token in "if for while case catch && || ?".split():
                for block in stack:
                    block["ccn"] += 1
        expected += [
            (*file_key, number, name, *block.values())
            for number, (name, block) in enumerate(methods, 1)
        ]
    metrics_df = snapshots.method_metrics(spark, small_dir)
    assert (
        rows(metrics_df, *FILE_KEY, "method_no", "method_name", "type_name", "ccn")
        == expected
    )


@pytest.mark.parametrize(
    "contents, expected",
    [
        (
            [
                "package p; class Base {} class Own {}",
                "package q; class Base {} class Own {} class Far extends p.Base {}",
                "package p; import q.Base; import r.*; import q.*; class A extends Base implements Own, Far, Gone {}",
                "package p; import unknown.Own; class B extends Own {}",
                "class X extends Y {} class Y extends X {} class Z extends Z {}",
            ],
            [
                ("X", 1, 1, 1, 1),
                ("Y", 1, 1, 1, 1),
                ("Z", 0, 0, 0, 0),
                ("p.A", 3, 0, 4, 2),
                ("p.B", 0, 0, 0, 0),
            ]
            + [(name, 0, 1, 0, 0) for name in ("p.Base", "p.Own", "q.Base")]
            + [("q.Far", 1, 1, 1, 1), ("q.Own", 0, 0, 0, 0)],
        ),
        (
            [f"class T{n:02} extends T{n + 1:02} {{}}" for n in range(12)],
            [(f"T{n:02}", int(n < 11), int(n > 0), 11 - n, 11 - n) for n in range(12)],
        ),
    ],
    ids=["names", "chain"],
)
def test_hierarchy(spark, contents, expected):
    hierarchy_df = hierarchy.build_type_hierarchy(
        declarations.types(files(spark, *contents))
    )
    assert rows(hierarchy_df.drop(*FILE_KEY, "type_no")) == expected


def test_method_changes_compare_full_files_before_and_after_commit(spark, tmp_path):
    before = (
        "class A { void same() { a(); }\nvoid grows(int n) { a(); }\nvoid goes() { } }"
    )
    after = "class A { void grows(int n) {\nif (n > 0) { a(); }\n}\n// void no() { }\nvoid same() { b(); } }"
    overloads = (
        "class B { void f(int n) { }\nvoid f(long n) { }\nclass C { void f() { } } }"
    )
    revisions = [
        ("ab", "1", 1, "p/A.java", "q\\A.java", before, after),
        ("ab", "1", 2, None, "B.java", None, overloads),
        ("ab", "2", 1, "D.java", None, "class D { D() { } }", None),
        ("ab", "2", 2, "A.java", "A.java", after, after),
        ("ab", "2", 3, "notes.txt", "notes.txt", before, after),
        ("ab", "2", 4, "E.java", "E.java", None, ""),
        ("cd", "1", 1, None, "B.java", None, overloads),
    ]
    changes_df = snapshots.method_changes(
        spark, write_exports(tmp_path, file_revisions=revisions * 2), ["ab"]
    )
    assert rows(changes_df.drop("project_name")) == [
        ("1", 1, "q/A.java", "A", "goes", 0, 1, None, 1, None, "removed"),
        ("1", 1, "q/A.java", "A", "grows", 1, 1, 3, 1, 2, "changed"),
        ("1", 2, "B.java", "B", "f", 1, None, 2, None, 2, "added"),
        ("1", 2, "B.java", "C", "f", 0, None, 1, None, 1, "added"),
        ("2", 1, "D.java", "D", "D", 0, 1, None, 1, None, "removed"),
    ]
