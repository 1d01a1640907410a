"""Detect extract and inline refactorings of methods, variables and attributes.

An extraction is verified by reversing it: substituting the definition for the name must reproduce code that was
removed from the method. Inlining is the same check with the old and new sides swapped. Statements are stored with one
token per line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codestrata.detectors.signatures import parameters
from codestrata.frames import (
    compute_once,
    lookup_join,
    lookup_by_nearest_scope,
    union_all,
)
from codestrata.functions.java import WORD_CHARACTER
from codestrata.operators.method_pairs import PAIR_KEY
from codestrata.schemas import COMMIT_KEY

MIN_OVERLAP_RATIO = 0.5

_EDIT_KEY = [*PAIR_KEY, "is_new"]
_CALLEE_KEY = [*COMMIT_KEY, "is_new", "name"]
_METHOD_LABEL_SQL = """CASE
    WHEN declared_in = file_no THEN IF(is_new, 'extract_method', 'inline_method')
    ELSE IF(is_new, 'extract_and_move_method', 'move_and_inline_method') END"""


def extractions(edited_pairs: DataFrame, unpaired_methods: DataFrame) -> DataFrame:
    """Return one row per edited method and ``name`` that was extracted from it or inlined into it.

    ``declared_in`` is the number of the file that declares the name, and ``share`` is the fraction of its statements
    found in the edited method. Code that is only copied, or is replaced by a call to different code, is not reported.
    """
    edits = _bidirectional_edits(edited_pairs)
    findings = union_all(
        [
            _detect_method_extractions(edits, unpaired_methods),
            _detect_variable_extractions(edits),
        ]
    )
    return findings.groupBy(
        *PAIR_KEY, "method_name", "refactoring_type", "name", "declared_in"
    ).agg(F.max("share").alias("share"))


def _bidirectional_edits(edited_pairs: DataFrame) -> DataFrame:
    """Unpivot each pair by side, with the statements unique to that side (``uses``) and to the other (``replaced``)."""
    unpivot_sql = "stack(2, true, new, old, false, old, new) AS (is_new, own, other)"
    is_constant = "is_new AND field.value <> '' AND NOT array_contains(other.attributes, field.name)"
    return (
        edited_pairs.selectExpr(*PAIR_KEY, "old.name AS method_name", unpivot_sql)
        .selectExpr(
            *(
                *_EDIT_KEY,
                "method_name",
                "own.file_no",
                "other.statements AS originals",
            ),
            "array_except(own.statements, other.statements) AS uses",
            "array_except(other.statements, own.statements) AS replaced",
            "array_except(own.variables, other.variables) AS variables",
            f"filter(own.fields, field -> {is_constant}) AS constants",
        )
        .where("size(uses) > 0 AND size(replaced) > 0")
    )


def _detect_method_extractions(
    edits: DataFrame, unpaired_methods: DataFrame
) -> DataFrame:
    """Find callees for which more than half of the statements appear in the other version of the caller.

    Arguments are substituted for parameters before comparing, and a returned expression only needs to match part of a
    statement. The call must replace at least one matching statement longer than a single token, which excludes simple
    accessors.
    """

    def occurs_in(statements_col: str, callee_statement: Column) -> Column:
        return_value = F.when(
            callee_statement.startswith("\nreturn\n"),
            F.substr(callee_statement, F.lit(len("\nreturn\n"))),
        )
        return F.array_contains(statements_col, callee_statement) | F.exists(
            statements_col, lambda stmt: stmt.contains(return_value)
        )

    def bind_arguments(statement: Column) -> Column:
        def substitute_token(token: Column) -> Column:
            return F.coalesce(
                F.get(
                    "arguments", F.array_position("parameters", token).cast("int") - 1
                ),
                token,
            )

        return F.array_join(
            F.transform(F.split(_pad_with_newlines(statement), "\n"), substitute_token),
            "\n",
        )

    callees = unpaired_methods.where("name <> type_name").withColumnRenamed(
        "file_no", "declared_in"
    )
    scoped_callees = callees.withColumn(
        "scopes",
        F.expr("array('type ' || type_name, 'file ' || declared_in, 'commit')"),
    )
    calls = lookup_by_nearest_scope(
        _extract_calls(edits), scoped_callees, _CALLEE_KEY, "declared_in"
    )
    calls = calls.select(
        *_EDIT_KEY,
        "name",
        "declared_in",
        _parse_call_arguments(F.col("tokens"), F.col("at")).alias("arguments"),
    )
    bodies = callees.select(
        *_CALLEE_KEY,
        "declared_in",
        "statements",
        parameters(F.col("after_name")).alias("parameters"),
    )
    calls_with_bodies = lookup_join(
        calls.distinct(),
        bodies.withColumn("parameters", F.col("parameters.name")),
        bodies.columns[:-2],
    )
    candidates = compute_once(
        calls_with_bodies, "pieces", F.transform("statements", bind_arguments)
    ).join(edits, _EDIT_KEY)
    for col_name in ("originals", "replaced"):
        candidates = compute_once(
            candidates, col_name, F.transform(col_name, _pad_with_newlines)
        )
    n_matched = F.size(F.filter("pieces", lambda stmt: occurs_in("originals", stmt)))
    nontrivial_statements = F.filter(
        "pieces", lambda stmt: ~stmt.rlike(r"\A\n(?:return\n)?[^\n]++\n\z")
    )
    return (
        candidates.where(
            F.exists(nontrivial_statements, lambda stmt: occurs_in("replaced", stmt))
        )
        .transform(compute_once, "share", n_matched / F.size("pieces"))
        .where(F.col("share") > MIN_OVERLAP_RATIO)
        .selectExpr(
            *PAIR_KEY,
            "method_name",
            f"{_METHOD_LABEL_SQL} AS refactoring_type",
            "name",
            "declared_in",
            "share",
        )
    )


def _extract_calls(edits: DataFrame) -> DataFrame:
    """Return one row per call in ``uses``, with its lookup scopes: the qualifying type, the file, then the commit."""
    type_scope_sql = (
        "IF(get(tokens, at - 1) = '.', 'type ' || get(tokens, at - 2), NULL)"
    )
    return (
        edits.selectExpr(
            *_EDIT_KEY,
            "file_no",
            r"explode(transform(uses, each -> split(each, '\n'))) AS tokens",
        )
        .selectExpr("*", "posexplode(tokens) AS (at, name)")
        .where(
            F.expr("get(tokens, at + 1) = '('")
            & F.col("name").rlike(rf"\A{WORD_CHARACTER}")
        )
        .withColumn(
            "scopes",
            F.expr(
                f"array_compact(array({type_scope_sql}, 'file ' || file_no, 'commit'))"
            ),
        )
    )


def _parse_call_arguments(tokens: Column, name_index: Column) -> Column:
    """Return the code of each argument of the call whose method name is at ``name_index``."""

    def consume_token(state: Column, token: Column) -> Column:
        depth = (
            state.depth
            + token.isin("(", "[").cast("int")
            - token.isin(")", "]").cast("int")
        )
        line = F.when((depth < 0) | ((token == ",") & (depth == 0)), "").otherwise(
            token
        )
        next_state = F.struct(
            depth.alias("depth"), F.concat(state.text, line, F.lit("\n")).alias("text")
        )
        return F.when(state.depth < 0, state).otherwise(next_state)

    final_state = F.aggregate(
        F.slice(tokens, name_index + 3, F.size(tokens)),
        F.expr("(0 AS depth, '' AS text)"),
        consume_token,
    )
    return F.array_remove(
        F.split(_merge_member_access_tokens(final_state.text), r"\A\n|\n\n"), ""
    )


def _detect_variable_extractions(edits: DataFrame) -> DataFrame:
    """Find variables and attributes whose values, when inlined into a statement, reproduce one from the other side.

    Definitions are substituted in reverse order, so a value may reference earlier ones. Parentheses are ignored.
    """

    def build_definition(kind: str, name: Column, value: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            name.alias("name"),
            _pad_with_newlines(value).alias("value"),
        )

    def parse_assignment(statement: Column) -> Column:
        return build_definition(
            "variable",
            *(
                F.regexp_extract(statement, r"(?dms)^([^\n]++)\n=\n(.+)", group)
                for group in (1, 2)
            ),
        )

    def inline_definition(state: Column, definition: Column) -> Column:
        text = F.replace(
            state.text, _pad_with_newlines(definition["name"]), definition["value"]
        )
        used = F.when(text == state.text, state.used).otherwise(
            F.array_append(state.used, definition)
        )
        return F.struct(text.alias("text"), used.alias("used"))

    def find_extracted_definitions(statement: Column) -> Column:
        initial_state = F.struct(
            _pad_with_newlines(statement).alias("text"), empty_definitions.alias("used")
        )
        return F.aggregate(
            F.reverse("definitions"),
            initial_state,
            inline_definition,
            get_used_if_matched,
        )

    def get_used_if_matched(state: Column) -> Column:
        return F.when(
            F.array_contains("replaced", _strip_parentheses(state.text)), state.used
        ).otherwise(empty_definitions)

    empty_definitions = F.array().cast(
        "array<struct<kind: string, name: string, value: string>>"
    )
    constants = F.transform(
        "constants",
        lambda field: build_definition("attribute", field["name"], field["value"]),
    )
    variables = F.filter(
        F.transform("uses", parse_assignment),
        lambda definition: F.array_contains("variables", definition["name"]),
    )
    label_sql = "IF(is_new, 'extract_', 'inline_') || kind AS refactoring_type"
    return (
        compute_once(edits, "definitions", F.concat(constants, variables))
        .where("size(definitions) > 0")
        .transform(
            compute_once,
            "replaced",
            F.transform(
                "replaced", lambda stmt: _strip_parentheses(_pad_with_newlines(stmt))
            ),
        )
        .select(
            *_EDIT_KEY,
            "method_name",
            "file_no",
            F.inline(F.flatten(F.transform("uses", find_extracted_definitions))),
        )
        .selectExpr(
            *PAIR_KEY,
            "method_name",
            label_sql,
            "name",
            "file_no AS declared_in",
            "1D AS share",
        )
    )


def _merge_member_access_tokens(code: Column) -> Column:
    """Merge each dot and the following name into one token so that members are not mistaken for variables."""
    return F.regexp_replace(code, r"(?dm)^\.\n(?!\n)", ".")


def _pad_with_newlines(code: Column) -> Column:
    """Add a newline at both ends of the code so that it only matches whole tokens."""
    return F.concat(F.lit("\n"), _merge_member_access_tokens(code), F.lit("\n"))


def _strip_parentheses(code: Column) -> Column:
    return F.regexp_replace(code, r"(?dm)^[()]\n", "")
