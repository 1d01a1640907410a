"""Detect changes to the parameters, return type, exceptions, annotations and access of methods matched across a commit.

The regex patterns in this module expect one token per line, each terminated by a newline.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codestrata.frames import compute_once
from codestrata.functions.java import WORD
from codestrata.operators.matching import SIDE_PREDICATES
from codestrata.operators.method_pairs import PAIR_KEY

# Java's modifier keywords.
ACCESS_MODIFIERS = "public|protected|private"
OTHER_MODIFIERS = (
    "abstract|default|final|native|static|strictfp|synchronized|transient|volatile"
)

_DOTTED_NAME = rf"{WORD}\n(?:\.\n{WORD}\n)*+"
_ANNOTATION = rf"(?dm)^@\n({_DOTTED_NAME})(?:\(\n\)\n)?"
# Maps each array field of a signature to the suffix of its add_* and remove_* refactoring types.
_NAME_LISTS = {
    "names": "parameter",
    "annotations": "method_annotation",
    "thrown": "thrown_exception_type",
}
_PARAMETER_COUNT_CHANGES = ("add_parameter", "remove_parameter")
_METHOD_LEVEL_CHANGES = {
    "reorder_parameter": "array_intersect(old.names, new.names) <> array_intersect(new.names, old.names)",
    "change_method_access_modifier": "old.access <> new.access",
    "change_return_type": "old.return_type <> new.return_type",
}


def detect_signature_changes(
    edited_pairs: DataFrame, existing_findings: DataFrame
) -> DataFrame:
    """Return one row per method pair, ``refactoring_type`` and ``subject``, which is empty for method-level changes.

    A parameter is not reported as added or removed if ``existing_findings`` already lists it for that pair, for
    example as part of a rename or a split.
    """
    changed_pairs = edited_pairs.where(
        "old.before_name <> new.before_name OR old.after_name <> new.after_name"
    )
    for side in SIDE_PREDICATES:
        changed_pairs = _with_signature(changed_pairs, side)

    def build_findings_sql(label: str, subjects_sql: str) -> str:
        return f"transform({subjects_sql}, subject -> struct('{label}' AS refactoring_type, subject))"

    type_changes_sql = "filter(old.names, name -> old.types[name] <> new.types[name])"
    finding_exprs = [
        *(
            build_findings_sql(
                f"add_{label}", f"array_except(new.{field}, old.{field})"
            )
            for field, label in _NAME_LISTS.items()
        ),
        *(
            build_findings_sql(
                f"remove_{label}", f"array_except(old.{field}, new.{field})"
            )
            for field, label in _NAME_LISTS.items()
        ),
        build_findings_sql("change_parameter_type", type_changes_sql),
        *(
            build_findings_sql(label, f"array_repeat('', int({condition}))")
            for label, condition in _METHOD_LEVEL_CHANGES.items()
        ),
    ]
    exclusion_exprs = (
        build_findings_sql(label, "split(concat_ws(',', old_names, new_names), ',')")
        for label in _PARAMETER_COUNT_CHANGES
    )
    findings = changed_pairs.selectExpr(
        *PAIR_KEY, f"inline(concat({', '.join(finding_exprs)}))"
    )
    return findings.join(
        existing_findings.selectExpr(
            *PAIR_KEY, f"inline(concat({', '.join(exclusion_exprs)}))"
        ),
        findings.columns,
        "left_anti",
    )


def parameters(after_name: Column) -> Column:
    """Parse the ``name`` and ``type`` of each parameter from the tokens after a method's opening parenthesis."""

    def update_state(state: Column, token: Column) -> Column:
        depth = F.greatest(
            state.depth + (token == "<").cast("int") - (token == ">").cast("int"),
            F.lit(0),
        )
        line = F.when((token == ",") & (depth == 0), "").otherwise(token)
        return F.struct(
            depth.alias("depth"), F.concat(state.text, line, F.lit("\n")).alias("text")
        )

    def parse_parameter(declaration: Column) -> Column:
        prefix, name, suffix = (
            F.regexp_extract(declaration, rf"(?dms)\A(.*)^({WORD})\n(.*)", group)
            for group in (1, 2, 3)
        )
        parameter_type = F.regexp_replace(
            F.concat(prefix, suffix), r"(?dm)^final\n", ""
        )
        return F.struct(name.alias("name"), parameter_type.alias("type"))

    tokens = F.slice(after_name, 1, F.array_position(after_name, ")").cast("int") - 1)
    declarations = F.split(
        F.aggregate(
            tokens, F.expr("struct(0 AS depth, '' AS text)"), update_state
        ).text,
        r"(?dm)^\n",
    )
    return F.filter(
        F.transform(declarations, parse_parameter),
        lambda parameter: parameter["name"] != "",
    )


def _with_signature(pairs: DataFrame, side: str) -> DataFrame:
    after_name = F.col(f"{side}.after_name")
    prefix = F.col("prefix")
    throws_clause = F.regexp_extract(
        F.concat(F.array_join(after_name, "\n"), F.lit("\n")),
        r"(?dms)^\)\nthrows\n(.*)",
        1,
    )
    unannotated_prefix = F.regexp_replace(prefix, _ANNOTATION, "")
    unique_parameters_sql = (
        "filter(listed, (each, i) -> array_position(listed.name, each.name) = i + 1)"
    )
    signature = F.struct(
        F.array_distinct("listed.name").alias("names"),
        F.expr(f"map_from_entries({unique_parameters_sql})").alias("types"),
        _names(prefix, _ANNOTATION).alias("annotations"),
        _names(throws_clause, f"({_DOTTED_NAME})").alias("thrown"),
        F.sort_array(
            F.array_distinct(_names(prefix, rf"(?dm)^({ACCESS_MODIFIERS})\n"))
        ).alias("access"),
        F.regexp_replace(
            unannotated_prefix, rf"(?dm)^(?:{ACCESS_MODIFIERS}|{OTHER_MODIFIERS})\n", ""
        ).alias("return_type"),
    )
    with_parameters = compute_once(pairs, "listed", parameters(after_name))
    with_prefix = compute_once(
        with_parameters,
        "prefix",
        _extract_declaration_prefix(F.col(f"{side}.before_name")),
    )
    return compute_once(with_prefix, side, signature).drop("listed", "prefix")


def _extract_declaration_prefix(before_name: Column) -> Column:
    """Return the tokens after the last brace or semicolon outside parentheses, omitting any inside parentheses."""

    def update_state(state: Column, token: Column) -> Column:
        depth = F.greatest(
            state.depth + (token == ")").cast("int") - (token == "(").cast("int"),
            F.lit(0),
        )
        is_done = state.is_over | ((depth == 0) & token.isin(";", "{", "}"))
        is_included = ~is_done & (F.least(state.depth, depth) == 0)
        text = F.when(is_included, F.concat(token, F.lit("\n"), state.text)).otherwise(
            state.text
        )
        return F.struct(
            depth.alias("depth"), is_done.alias("is_over"), text.alias("text")
        )

    return F.aggregate(
        F.reverse(before_name),
        F.expr("struct(0 AS depth, false AS is_over, '' AS text)"),
        update_state,
    ).text


def _names(text: Column, pattern: str) -> Column:
    return F.transform(
        F.regexp_extract_all(text, F.lit(pattern)),
        lambda name: F.replace(name, F.lit("\n")),
    )
