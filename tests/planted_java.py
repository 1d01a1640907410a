"""Synthetic commits that extract, inline and move code, each with its expected findings."""

from tests.building import make_revision

METHOD_STATEMENTS = "open(); read(); close();"
CLASS_BODY = f"int n; void f() {{ {METHOD_STATEMENTS} }}"
N_BULK_MODULES = 300


def edit(
    header: str,
    before: str | None,
    after: str | None,
    folder: str = "p",
    new_header: str | None = None,
) -> tuple:
    """Build a revision of a single-class file from the class body before and after. None means the file does not exist."""
    versions = ((header, before), (new_header or header, after))
    paths = (
        None if body is None else f"{folder}/{name.split()[0]}.java"
        for name, body in versions
    )
    return *paths, *(
        None if body is None else f"class {name} {{ {body} }}"
        for name, body in versions
    )


def moved(
    old_path: str,
    new_path: str,
    text: str = f"class A {{ {CLASS_BODY} class In {{ }} }}",
) -> tuple:
    return old_path, new_path, text, text


def reverse_edits(edits: list[tuple]) -> list[tuple]:
    return [
        (new_path, old_path, after, before)
        for old_path, new_path, before, after in edits
    ]


EXTRACT_WITH_ARGUMENTS_EDITS = [
    edit(
        "A",
        "void f() { a(); this.size = m(1, k[2]); log(text); }",
        "void f() { a(); g(m(1, k[2]), text); } void g(int size, String s) { this.size = size; log(s); }",
    )
]
EXTRACT_TO_OTHER_FILE_EDITS = [
    edit("A", CLASS_BODY, "int n; void f() { tool.g(); }"),
    edit("B", "", f"void g() {{ {METHOD_STATEMENTS} }}"),
]
EXTRACT_VARIABLE_EDITS = [
    edit(
        "A",
        "T f() { return (a + b) * c.sum; }",
        "T f() { T sum = a + b; return sum * c.sum; }",
    )
]

# Maps each commit name to (file revisions, expected findings).
EXTRACTION_CASES = {
    "arguments bound": (EXTRACT_WITH_ARGUMENTS_EDITS, ["extract_method g"]),
    "inlined": (reverse_edits(EXTRACT_WITH_ARGUMENTS_EDITS), ["inline_method g"]),
    "other file": (EXTRACT_TO_OTHER_FILE_EDITS, ["extract_and_move_method g"]),
    "from other file": (
        reverse_edits(EXTRACT_TO_OTHER_FILE_EDITS),
        ["move_and_inline_method g"],
    ),
    "named type": (
        [
            edit("A", CLASS_BODY, "int n; void f() { B.g(); }"),
            EXTRACT_TO_OTHER_FILE_EDITS[1],
            edit("C", "", "void g() { x(); }"),
        ],
        ["extract_and_move_method g"],
    ),
    "ambiguous": (
        [*EXTRACT_TO_OTHER_FILE_EDITS, edit("C", "", "void g() { x(); }")],
        [],
    ),
    "expression": (
        [
            edit(
                "A",
                "T f() { if (n > 1) { x(); } }",
                "T f() { if (big(n)) { x(); } } T big(T v) { return v > 1; }",
            )
        ],
        ["extract_method big"],
    ),
    "two callers": (
        [
            edit(
                "A",
                f"{CLASS_BODY} T h() {{ {METHOD_STATEMENTS} }}",
                f"int n; void f() {{ g(); }} T h() {{ g(); }} T g() {{ {METHOD_STATEMENTS} }}",
            )
        ],
        ["extract_method g"] * 2,
    ),
    "only copied": (
        [
            edit(
                "A",
                f"T f() {{ {METHOD_STATEMENTS} x(); }}",
                f"T f() {{ {METHOD_STATEMENTS} g(); }} T g() {{ {METHOD_STATEMENTS} }}",
            )
        ],
        [],
    ),
    "never called": (
        [
            edit(
                "A",
                CLASS_BODY,
                f"int n; void f() {{ x(); }} void g() {{ {METHOD_STATEMENTS} }}",
            )
        ],
        [],
    ),
    "other code": (
        [
            edit(
                "A",
                CLASS_BODY,
                "int n; void f() { g(); h(); } void g() { open(); x(); } void h() { }",
            )
        ],
        [],
    ),
    "accessor": (
        [edit("A", "T f() { x(n); }", "T f() { x(getN()); } T getN() { return n; }")],
        [],
    ),
    "variable": (EXTRACT_VARIABLE_EDITS, ["extract_variable sum"]),
    "variable inlined": (
        reverse_edits(EXTRACT_VARIABLE_EDITS),
        ["inline_variable sum"],
    ),
    "chain": (
        [
            edit(
                "A",
                "T f() { x(h(a + b), k()); }",
                "T f() { T s = a + b; T t = h(s); T u = k(); T v = 0; x(t, u); }",
            )
        ],
        [f"extract_variable {name}" for name in "stu"],
    ),
    "other value": (
        [edit("A", "T f() { x(a + b); }", "T f() { T s = a - b; x(s); }")],
        [],
    ),
    "constant": (
        [
            edit(
                "A",
                'T f() { x("a;b"); }',
                'static final String SEP = "a;b"; int n = 1; T f() { x(SEP); }',
            )
        ],
        ["extract_attribute SEP"],
    ),
}

PULL_UP_EDITS = [
    edit("A extends S", "T n = 1;", ""),
    edit("B extends S", "private T n;", ""),
    edit("S", "", "@X T n;"),
]
NESTED_CLASS_BODY = f"{CLASS_BODY} A() {{ x(); }} class In {{ T m; }}"
RESTRUCTURING_CASES = {
    "class renamed": (
        [edit("A", CLASS_BODY, CLASS_BODY, new_header="B")],
        ["rename_class A B"],
    ),
    "class moved": ([moved("java/p/A.java", "java/q/A.java")], ["move_class A A"]),
    "deleted and added": (
        [edit("A", NESTED_CLASS_BODY, None), edit("A", None, NESTED_CLASS_BODY, "q")],
        ["move_class A A"],
    ),
    "class moved and renamed": (
        [
            edit("A", CLASS_BODY, None),
            edit("B", None, CLASS_BODY.replace("f()", "g()"), "q"),
        ],
        ["move_and_rename_class A B", "rename_method A.f B.g"],
    ),
    "unrelated classes": (
        [edit("A", CLASS_BODY, None), edit("B", None, "int n; void g() { x(); }")],
        [],
    ),
    "unnested": (
        [edit("A", f"class B {{ {CLASS_BODY} }}", ""), edit("B", None, CLASS_BODY)],
        ["move_class B B"],
    ),
    "source folder": (
        [
            moved(f"a/java/{package}/A.java", f"b/java/{package}/A.java")
            for package in "pq"
        ],
        ["move_source_folder a/java b/java"],
    ),
    "attribute": (
        [edit("A", "Map<K, V> n;", ""), edit("B", "", "Map<K, V> n;")],
        ["move_attribute A.n B.n"],
    ),
    "other attribute": (
        [
            edit("A", "Map<K, V> n; T m = 1;", ""),
            edit("B", "", "Map<V, V> n; T m = 2;"),
        ],
        [],
    ),
    "no attributes": (
        [
            edit("A", "abstract T f() throws E; T a = x > y;", ""),
            edit("B", "", "T g() throws E; T b = z > y;"),
        ],
        [],
    ),
    "attributes up": (
        PULL_UP_EDITS,
        ["pull_up_attribute A.n S.n", "pull_up_attribute B.n S.n"],
    ),
    "attributes down": (
        reverse_edits(PULL_UP_EDITS),
        ["push_down_attribute S.n A.n", "push_down_attribute S.n B.n"],
    ),
    "new class": (
        [edit("A", CLASS_BODY, "B b;"), edit("B", None, CLASS_BODY)],
        ["extract_class A B", "move_attribute A.n B.n", "move_method A.f B.f"],
    ),
    "new superclass": (
        [
            edit("A", CLASS_BODY, "", new_header="A extends S"),
            edit("S", None, CLASS_BODY),
        ],
        [
            "extract_superclass A S",
            "pull_up_attribute A.n S.n",
            "pull_up_method A.f S.f",
        ],
    ),
    "new subclass": (
        [
            edit("A", CLASS_BODY, "int n;"),
            edit("B extends A", None, f"void f() {{ {METHOD_STATEMENTS} }}"),
        ],
        ["extract_subclass A B", "push_down_method A.f B.f"],
    ),
    "new interface": (
        [
            edit("A", CLASS_BODY, CLASS_BODY, new_header="A implements I, J"),
            (None, "q/I.java", None, "interface I { void f(); }"),
            (None, "q/J.java", None, "interface J { void g(); }"),
        ],
        ["extract_interface A I"],
    ),
    "odd texts": (
        [
            ("A.java", "A.java", "", "class A { int"),
            (None, None, "class B { T n = ", None),
        ],
        [],
    ),
}

# A single commit that applies the same refactorings in many modules, with identical names in each.
BULK_EDITS = [
    revision
    for module in range(N_BULK_MODULES)
    for revision in (
        edit(
            "A extends S",
            CLASS_BODY,
            f"void f() {{ g(); }} void g() {{ {METHOD_STATEMENTS} }}",
            f"m{module}",
        ),
        edit("S", "", "int n;", f"m{module}"),
    )
]


def as_file_revisions(commits: dict) -> list[dict]:
    return [
        make_revision(name, file_no, *revision)
        for name, (edits, _) in commits.items()
        for file_no, revision in enumerate(edits)
    ]
