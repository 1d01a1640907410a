"""Tests for Java source metrics against a reference tokenizer, and for package and source root detection."""

import random
import re

from codestrata.operators import lineage, snapshots
from codestrata.schemas import EXPORT_SCHEMAS
from tests.building import make_df, rows

TOKEN_PATTERN = re.compile(
    r"""(\s+|//[^\n]*|/\*.*?(?:\*/|\Z))|"(?:[^"\\\n]|\\[^\n])*"|'(?:[^'\\\n]|\\[^\n])*'|[\w$]+|&&|\|\||.""",
    re.DOTALL,
)
WORD_PATTERN = re.compile(r"[\w$]+")
DECISION_TOKENS = {"if", "for", "while", "case", "catch", "&&", "||", "?"}
NON_METHOD_KEYWORDS = {"if", "for", "while", "switch", "catch", "try", "synchronized"}


def is_method_start(tokens: list[str], index: int) -> bool:
    if (
        not WORD_PATTERN.fullmatch(tokens[index])
        or tokens[index] in NON_METHOD_KEYWORDS
        or tokens[index - 1] in ("new", ".")
    ):
        return False
    end = next(i for i in range(index + 2, len(tokens)) if tokens[i] in ("(", ")", ""))
    if tokens[index + 1] != "(" or tokens[end] != ")":
        return False
    end += 1
    if tokens[end] == "throws":
        while WORD_PATTERN.fullmatch(tokens[end]) or tokens[end] in (".", ","):
            end += 1
    return tokens[end] == "{"


def reference_metrics(source: str) -> tuple:
    matches = [match for match in TOKEN_PATTERN.finditer(source) if not match[1]]
    tokens = [match[0] for match in matches] + ["", ""]
    methods = [tokens[i] for i in range(len(matches)) if is_method_start(tokens, i)]
    code_lines = {source.count("\n", 0, match.start()) for match in matches}
    return (
        len(code_lines),
        len(matches),
        len(methods) + sum(token in DECISION_TOKENS for token in tokens),
        methods,
    )


def make_snapshot_df(spark, contents: dict[str, str | None]):
    return make_df(
        spark,
        EXPORT_SCHEMAS["source_files"],
        [("ab", "1", path, text) for path, text in contents.items()],
    )


def test_file_metrics_for_small_class(spark):
    source = """/* if (x) { */ class A {
        A() { s = "if // not a comment"; }  // while
        void größe(int a)
            throws io.E, F { if (a > 0 && b) c = d ? '"' : 1; }
        Object o = outer.new Inner() { };
    } /* never closed: for"""
    metrics_df = snapshots.file_metrics(
        make_snapshot_df(
            spark, {"A.JAVA": source, "Null.java": None, "runjava": source}
        )
    )
    assert rows(metrics_df, "path", "nloc", "ccn", "methods") == [
        ("A.JAVA", 6, 5, ["A", "größe"]),
        ("Null.java", 0, 0, []),
    ]


def test_file_metrics_match_reference_on_random_input(spark):
    # Synthetic, deliberately malformed Java.
    fragments = [
        *"(){}.,;?&|\"'\\/*",
        *" \n \t\r\u00a0",
        "if",
        "new",
        "throws",
        "case",
        "try",
        "f",
        "é1",
        "𝒜",
        "$",
        "😀",
    ]
    fragments += ["f()", "g (a) {", "(){", " new ", " throws ", "/*", "*/", "//", '"x"']
    rng = random.Random(1)
    sources = {
        f"{i:04}.java": "".join(rng.choices(fragments, k=rng.randrange(40)))
        for i in range(3000)
    }
    actual = rows(
        snapshots.file_metrics(make_snapshot_df(spark, sources)),
        "path",
        "nloc",
        "token_count",
        "ccn",
        "methods",
    )
    assert {sources[path]: tuple(metrics) for path, *metrics in actual} == {
        s: reference_metrics(s) for s in sources.values()
    }


def test_assigns_deepest_source_root_even_if_inferred_from_other_files(spark):
    expected = {
        "src/java/org/a/A.java": "src/java/",
        "src\\java\\org\\a\\java\\org\\b\\B.java": "src/java/org/a/java/",
        "src/java/com/c/java/C.java": "src/java/",
        "src/java/org/D.java": "src/java/",
        "lib/java/org/F.java": None,
        "java/org/g/G.java": None,
        "runjava": None,
    }
    files_df = make_snapshot_df(
        spark, dict.fromkeys([*expected, "x/java/org/y/Z.java.orig"])
    )
    assert rows(snapshots.source_roots(files_df), "source_root") == [
        ("src/java/",),
        ("src/java/org/a/java/",),
    ]
    assert (
        dict(rows(snapshots.assign_source_roots(files_df), "path", "source_root"))
        == expected
    )


def test_package_metrics_count_all_files_directly_in_a_java_folder(spark):
    measures = [
        ("ab", "1", "/srv/ab/p/A.java", 10, 2, 100),
        ("ab", "1", "/srv/ab/p/A.java", 10, 2, 100),
        ("ab", "1", "C:\\ab\\p\\build.py", 5, None, None),
        ("ab", "1", "/srv/ab/p/q/tool.py", 7, 1, 1),
        ("ab", "1", "/srv/ab/Top.JAVA", None, None, None),
        ("ab", "1", "/elsewhere/p/B.java", 9, 9, 9),
    ]
    metrics_df = snapshots.compute_package_metrics(
        snapshots.normalize_file_measures(
            make_df(spark, EXPORT_SCHEMAS["file_measures"], measures)
        )
    )
    assert rows(metrics_df.drop("project_name", "version")) == [
        ("", 1, 0, 0, 0, 0, 0, 0),
        ("p", 2, 15, 100, 2, 7.5, 1, 50),
    ]


def test_package_cycles_use_only_actual_imports_of_declared_packages(spark):
    sources = {
        "A.java": "package a . x;\nimport b.B; import c.C;",
        "B.java": "/* package z; */ package b; import a.x\n.*; import b.Own;",
        "C.java": 'package c; import static a.x.A; // import b.B;\nString s = "import b.B;"; import b.B.Inner;',
        "D.java": "import a.x.A;",
    }
    cycles_df = lineage.find_package_cycles(make_snapshot_df(spark, sources))
    assert rows(cycles_df.drop("project_name", "version")) == [
        ("a.x", "a.x", 2),
        ("b", "a.x", 2),
        ("c", "c", 1),
    ]
