"""Parse Java code into an outline of types, methods and statements.

Input rows are ``(code_id, code)`` with stripped source code. :func:`split_into_types` takes whole files, and the other
functions take its output. Each row is parsed independently, without a shuffle or a sort.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codestrata.frames import compute_once
from codestrata.functions import java
from codestrata.functions.java import (
    ANNOTATION,
    TYPE_ARGUMENTS,
    WORD,
    WORD_CHARACTER,
    WORD_END,
    WORD_START,
    keyword_pattern,
)
from codestrata.operators import declarations
from codestrata.operators.blocks import outside, with_blocks

LONG_STATEMENT_CHARACTERS = 120
LONG_IDENTIFIER_CHARACTERS = 30
COMPLEX_CONDITION_OPERATORS = 3
TYPE_SWITCH_CASES = 3

_TYPE_HEADER = rf"(?<![.@])({keyword_pattern('class', 'interface', 'enum', 'record')})\s({WORD})([^{{}};=]*+)\{{"
_TYPE_NAME = rf"(?=\p{{Lu}}){WORD_START}{WORD}"
_END_OF_TYPE = r"[\p{L}\p{N}>\]]"
_FIELD = rf"\A[^(=]*{_END_OF_TYPE}\s({WORD})\s?[=;,]"
_LONG_NAME = rf"{WORD_CHARACTER}{{{LONG_IDENTIFIER_CHARACTERS + 1},}}+"
_LONG_DECLARED_NAME = rf"\s(?<={_END_OF_TYPE}\s)(?<!return\s){_LONG_NAME}\s?[=;,:)]"
_MAGIC_NUMBER = (
    rf"(?=[0-9]){WORD_START}(?<![0-9]\.)(?![01](?:\.0)?[lLfFdD]?{WORD_END}(?!\.))[0-9]"
)
_OWN_NAME = rf"{WORD_START}(?:this\s?\.\s?|(?<!\.))({WORD})"
_OWN_CALL = rf"{_OWN_NAME}\s?\("
_MEMBER_ACCESS = rf"{WORD_START}(?<!\.){WORD}\.{WORD}"
_PARAMETER_NAME = rf"{WORD_START}({WORD})\s?(?:,|\z)"
_SWITCH_ON_TYPE_CODE = (
    rf"{keyword_pattern('switch')}\s?\([^()]*(?i:type|kind)(?:\(\))?\s?\)"
)


def _count(pattern: str, text: Column | str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _matches_pattern(pattern: str, text: Column | str) -> Column:
    return F.rlike(text, F.lit(pattern))


def _contains_token(word: str, text: Column | str) -> Column:
    """Check whether ``word`` is a token of the text. The substring check avoids the regex for most statements."""
    return F.contains(text, F.lit(word)) & _matches_pattern(keyword_pattern(word), text)


def split_into_types(files: DataFrame) -> DataFrame:
    """Return one row of ``code`` per type, including nested and local types, with the file's id as ``file_id``.

    A type's code excludes the types nested inside it. Each row includes the file's package and imports.
    """
    file_columns = {
        "declared_package": java.declared_package("code"),
        "imports": java.imports("code"),
    }
    nested_types_sql = (
        "filter(types, other -> block.open < other.open AND other.open < block.close)"
    )
    own_texts_sql = outside(
        "texts",
        "block.open - 1",
        "block.close + 1",
        f"{nested_types_sql}.open",
        f"{nested_types_sql}.close",
    )
    explode_types_sql = f"inline(transform(types, block -> struct(block.open AS position, array_join({own_texts_sql}, '') AS code)))"
    return (
        declarations.with_code_fragments(
            files.withColumns(file_columns), F.col("code"), _TYPE_HEADER
        )
        .selectExpr("code_id", *file_columns, explode_types_sql)
        .selectExpr(
            "code_id AS file_id",
            "struct(code_id, position) AS code_id",
            "code",
            *file_columns,
        )
    )


def members(types_df: DataFrame) -> DataFrame:
    """Compute metrics per method, plus one row per type with a null ``method_name`` for the code outside methods.

    Methods with the same body have the same ``fingerprint``. ``n_used_fields`` counts the fields of its own type that
    a method references. ``n_foreign_members`` is the maximum number of distinct members accessed on any one parameter.
    """
    body = F.col("body")
    header = F.col("texts")[0]
    is_method = F.col("method_name").isNotNull()

    def count_statements(
        precheck: Column, predicate: Callable[[Column], Column]
    ) -> Column:
        return F.when(precheck, F.size(F.filter("statements", predicate)))

    def is_condition(text: Column) -> Column:
        return _contains_token("if", text) | _contains_token("while", text)

    def is_complex_condition(text: Column) -> Column:
        return is_condition(text) & (
            _count(r"&&|\|\|", text) >= COMPLEX_CONDITION_OPERATORS
        )

    def closes_empty_catch(text: Column, index: Column) -> Column:
        is_first_in_block = F.col("depths")[index + 1] == F.col("depths")[index] + 1
        return (
            (text == "}")
            & is_first_in_block
            & _contains_token("catch", F.col("texts")[index])
        )

    def lacks_default(switch: Column) -> Column:
        return ~F.exists(
            switch["own"],
            lambda text: _contains_token("default", text)
            & _matches_pattern(r"default\s?(?::|->)", text),
        )

    def is_type_switch(switch: Column) -> Column:
        n_cases = _count(keyword_pattern("case"), F.array_join(switch["own"], "\n"))
        return _matches_pattern(_SWITCH_ON_TYPE_CODE, switch["header"]) & (
            n_cases >= TYPE_SWITCH_CASES
        )

    parameters = F.regexp_replace(
        F.regexp_extract(header, java.METHOD_HEADER, 2), TYPE_ARGUMENTS, ""
    )
    uses_parameter = F.expr(
        "exists(parameter_names, name -> contains(body, name || '.'))"
    )
    accesses = F.when(
        uses_parameter,
        F.array_distinct(F.regexp_extract_all(body, F.lit(_MEMBER_ACCESS), 0)),
    )
    accesses_per_parameter_sql = "transform(parameter_names, name -> size(filter(accesses, a -> startswith(a, name || '.'))))"
    references_field = is_method & F.expr(
        "exists(declared, each -> each.field <> '' AND contains(body, each.field))"
    )
    used_fields = F.array_intersect(
        F.regexp_extract_all(body, F.lit(_OWN_NAME)), "declared.field"
    )
    non_final_code = F.array_join(
        F.filter("statements", lambda text: ~_contains_token("final", text)), "\n"
    )
    unsupported_exception = "UnsupportedOperationException"
    counts = {
        "n_parameters": _count(r"[^,\s][^,]*", "parameters"),
        "n_public_headers": _contains_token("public", header),
        "n_lines": java.code_lines(body),
        "n_decisions": java.count_decision_points(body),
        "n_fields": F.when(
            ~is_method, F.expr("size(array_remove(declared.field, ''))")
        ),
        "n_open_fields": F.when(
            ~is_method,
            F.expr("size(filter(declared, each -> each.field <> '' AND each.open))"),
        ),
        "n_long_statements": F.size(
            F.filter(
                "statements", lambda text: F.length(text) > LONG_STATEMENT_CHARACTERS
            )
        ),
        "n_long_identifiers": _count(
            _LONG_DECLARED_NAME, F.concat_ws(" ", header, body)
        ),
        "n_magic_numbers": _count(
            _MAGIC_NUMBER,
            F.when(body.contains("final"), non_final_code).otherwise(body),
        ),
        "n_complex_conditions": count_statements(
            body.contains("&&") | body.contains("||"), is_complex_condition
        ),
        "n_empty_catches": F.when(
            body.contains("catch"), F.size(F.filter("statements", closes_empty_catch))
        ),
        "n_switches_without_default": F.array_size(F.filter("switches", lacks_default)),
        "n_type_switches": F.array_size(F.filter("switches", is_type_switch)),
        "n_type_tests": count_statements(
            body.contains("instanceof"),
            lambda text: _contains_token("instanceof", text) & is_condition(text),
        ),
        "n_refusals": count_statements(
            body.contains(unsupported_exception),
            lambda text: _contains_token(unsupported_exception, text)
            & _contains_token("throw", text),
        ),
        "n_used_fields": F.when(references_field, F.size(used_fields)),
        "n_foreign_members": F.when(
            F.col("accesses").isNotNull(),
            F.expr(f"array_max({accesses_per_parameter_sql})"),
        ),
    }
    # Only calls made by constructors are needed, and by convention only constructor names are capitalised.
    calls = F.when(
        _matches_pattern(r"\A\p{Lu}", "method_name"),
        F.regexp_extract_all(body, F.lit(_OWN_CALL)),
    ).otherwise(F.array())
    return (
        _split_member_statements(types_df)
        .withColumn("statements", F.expr("slice(texts, 2, size(texts))"))
        .withColumns(
            {"body": F.array_join("statements", "\n"), "parameters": parameters}
        )
        .withColumn(
            "parameter_names",
            F.regexp_extract_all("parameters", F.lit(_PARAMETER_NAME)),
        )
        .withColumn("accesses", accesses)
        .transform(
            compute_once,
            "switches",
            F.when(F.concat(header, body).contains("switch"), _extract_switches()),
        )
        .select(
            "code_id",
            "method_name",
            *(
                F.coalesce(count.cast("bigint"), F.lit(0)).alias(name)
                for name, count in counts.items()
            ),
            F.expr(
                "IF(method_name IS NULL, array_remove(declared.method, ''), array()) AS abstract_methods"
            ),
            calls.alias("calls"),
            F.xxhash64(body).alias("fingerprint"),
        )
    )


def _split_member_statements(types_df: DataFrame) -> DataFrame:
    """Return one row per outermost method and one for the rest of each type, with the code split into ``texts``.

    Code is split after every brace and semicolon. The first element is the method header, or empty for the non-method
    row. ``depths`` holds the number of open braces before each element, and ``declared`` lists the type's fields and
    its methods without a body.
    """

    def to_method_span(block: Column) -> Column:
        # An unclosed method ends where the next unclosed block opens.
        fallback_end = F.coalesce(
            F.get("unclosed", block["level"]), F.size("texts") - 1
        )
        last = F.when(block["close"] < F.size("texts"), block["close"]).otherwise(
            fallback_end
        )
        name = F.regexp_extract(F.col("texts")[block["open"]], java.METHOD_HEADER, 1)
        return F.struct(
            name.alias("name"), (block["open"] + 1).alias("first"), last.alias("last")
        )

    def parse_declaration(text: Column, unannotated_text: Column) -> Column:
        method = F.when(_matches_pattern(_FIELD, unannotated_text), "").otherwise(
            F.regexp_extract(unannotated_text, _OWN_CALL, 1)
        )
        is_public_mutable = _contains_token("public", text) & ~_contains_token(
            "final", text
        )
        field = F.regexp_extract(unannotated_text, _FIELD, 1)
        return F.struct(
            field.alias("field"),
            method.alias("method"),
            is_public_mutable.alias("open"),
        )

    fragments = F.regexp_extract_all("code", F.lit(r"\s?([^{};]*[{};]|[^{};]+)"))
    methods = F.filter(
        F.transform("blocks", to_method_span),
        lambda span: (span["name"] != "") & (span.first <= span.last),
    )
    bounds = ("-1", "size(texts)", "methods.first", "methods.last")
    texts_sql = outside("texts", *bounds)
    depths_sql = outside("depths", *bounds)
    non_method_sql = f"(string(NULL) AS method_name, array_prepend({texts_sql}, '') AS texts, array_prepend({depths_sql}, 0) AS depths)"
    declaration_texts = F.expr(
        "filter(rest.texts, (text, at) -> rest.depths[at] = 1 AND endswith(text, ';'))"
    )
    unannotated_texts = F.transform(
        declaration_texts, lambda text: F.regexp_replace(text, ANNOTATION, "")
    )
    outermost_methods_sql = """transform(filter(methods, (method, k) -> k = 0 OR ends[k - 1] < method.first), method -> struct(
        method.name AS method_name,
        slice(texts, method.first, method.last - method.first + 2) AS texts,
        slice(depths, method.first, method.last - method.first + 2) AS depths))"""
    return (
        with_blocks(compute_once(types_df, "texts", fragments), "texts")
        .transform(
            compute_once,
            "unclosed",
            F.expr("filter(blocks, block -> block.close = size(texts)).open"),
        )
        .transform(compute_once, "methods", methods)
        .transform(compute_once, "ends", F.sort_array("methods.last"))
        .transform(compute_once, "rest", F.expr(non_method_sql))
        .transform(
            compute_once,
            "declared",
            F.zip_with(declaration_texts, unannotated_texts, parse_declaration),
        )
        .selectExpr(
            "code_id",
            "declared",
            f"inline(concat(array(rest), {outermost_methods_sql}))",
        )
    )


def _extract_switches() -> Column:
    """Return each switch in a member's ``texts`` as its ``header`` and the statements directly inside it (``own``)."""

    def parse_switch(header: Column, index: Column) -> Column:
        depths = F.col("depths")
        depth = F.col("depths")[index]
        block_length = (
            F.array_position(
                F.array_append(F.slice(depths, index + 2, F.size(depths)), depth), depth
            )
            - 1
        )
        direct_statements = F.filter(
            F.slice("texts", index + 2, block_length.cast("int")),
            lambda _, i: depths[index + 1 + i] == depth + 1,
        )
        switch_struct = F.struct(header.alias("header"), direct_statements.alias("own"))
        return F.when(
            header.endswith("{") & _contains_token("switch", header), switch_struct
        )

    return F.filter(
        F.transform("texts", parse_switch),
        lambda switch: F.array_size(switch["own"]) > 0,
    )


def extract_declared_types(types_df: DataFrame) -> DataFrame:
    """Return one row per type with its supertypes, imports and the capitalised names it references."""
    supertype_clauses = F.regexp_replace(
        F.regexp_extract("code", _TYPE_HEADER, 3),
        rf"{TYPE_ARGUMENTS}|\([^()]*+\)|\spermits\s[^{{]*+",
        "",
    )
    return types_df.select(
        "code_id",
        "declared_package",
        F.regexp_extract("code", _TYPE_HEADER, 1).alias("type_kind"),
        F.regexp_extract("code", _TYPE_HEADER, 2).alias("type_name"),
        F.regexp_extract_all(supertype_clauses, F.lit(_TYPE_NAME), 0).alias(
            "supertypes"
        ),
        "imports",
        F.array_distinct(F.regexp_extract_all("code", F.lit(_TYPE_NAME), 0)).alias(
            "mentions"
        ),
        java.code_lines("code").alias("n_type_lines"),
    )
