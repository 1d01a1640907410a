"""Detect statement-level code smells in Java methods, with their line numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codestrata.frames import lookup_join
from codestrata.functions import paths
from codestrata.operators import syntax
from codestrata.operators.syntax import (
    CLOSES,
    IS_WORD,
    OPENS,
    OPENS_METHOD,
    RUNNING_WINDOW,
    with_enclosing_scope,
)
from codestrata.schemas import FILE_KEY

LONG_IDENTIFIER_THRESHOLD = 30
LONG_STATEMENT_THRESHOLD = 120
COMPLEX_CONDITION_THRESHOLD = 3

_ENDS_STATEMENT = f"({OPENS} OR {CLOSES} OR mark = ';')"
_SINGLE_TOKEN_SMELLS = {
    "magic_number": "left(token, 1) BETWEEN '0' AND '9' AND token NOT IN ('0', '1')",
    "long_identifier": f"{IS_WORD} AND length(token) >= {LONG_IDENTIFIER_THRESHOLD}",
}
_MULTI_TOKEN_SMELLS = {
    "long_statement": f"mark = ';' AND n_characters - n_before_statement - 1 > {LONG_STATEMENT_THRESHOLD}",
    "complex_conditional": f"condition_line IS NOT NULL AND n_operators_at_end - n_operators >= {COMPLEX_CONDITION_THRESHOLD}",
    "missing_default": "token = 'switch' AND NOT next_block_has_default",
}


def statement_smells(files: DataFrame) -> DataFrame:
    """Return one row per method, ``smell`` and ``line_no`` in ``.java`` files. Tokens belong to the innermost method.

    - ``magic_number``: a word that starts with a digit, other than 0 and 1.
    - ``long_identifier``: a word of 30 or more characters.
    - ``long_statement``: a semicolon after more than 120 characters of tokens since the last brace or semicolon.
    - ``complex_conditional``: an ``if`` or ``while`` whose condition has three or more ``&&`` and ``||``.
    - ``missing_default``: a ``switch`` whose block has no ``default`` of its own.
    """
    sources = syntax.with_code_id(files.where(paths.has_java_extension("path")))
    tokens = _filter_method_tokens(
        _with_running_counts(syntax.explode_tokens(syntax.tokenized(sources)))
    )
    smell_exprs = (
        f"IF({condition}, '{smell}', NULL)"
        for smell, condition in (_SINGLE_TOKEN_SMELLS | _MULTI_TOKEN_SMELLS).items()
    )
    smells = tokens.selectExpr(
        *(
            "code_id",
            "method.method_no",
            f"explode(array_compact(array({', '.join(smell_exprs)}))) AS smell",
        ),
        *("coalesce(condition_line, line) AS line_no", "method.method_name"),
    )
    return lookup_join(
        sources.select(*FILE_KEY, "code_id"), smells.distinct(), ["code_id"]
    ).drop("code_id")


def _with_running_counts(tokens: DataFrame) -> DataFrame:
    """Keep structural tokens and smell candidates, and add the running counts whose differences measure the smells."""
    window_spec = "PARTITION BY code_id ORDER BY at"
    operator_count_sql = "count_if(token IN ('&&', '||'))"
    keyword_line_sql = (
        f"lag(IF(token IN ('if', 'while'), line, NULL)) OVER ({window_spec})"
    )
    with_counts = tokens.selectExpr(
        "*",
        f"sum(length(token)) {RUNNING_WINDOW} AS n_characters",
        f"{operator_count_sql} {RUNNING_WINDOW} AS n_operators",
        f"{operator_count_sql} OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS n_in_file",
        f"IF(mark = '(', {keyword_line_sql}, NULL) AS condition_line",
        f"IF(mark IN ('(', ')'), sum(int(mark = '(') - int(mark = ')')) {RUNNING_WINDOW} + int(mark = ')'), NULL) AS nesting",
    )
    predicates = [
        _ENDS_STATEMENT,
        "mark IN ('(', ')', 'M')",
        "token IN ('switch', 'default')",
        *_SINGLE_TOKEN_SMELLS.values(),
    ]
    preceding_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return with_counts.where(" OR ".join(predicates)).selectExpr(
        "*",
        f"int(count_if(mark = 'M') {RUNNING_WINDOW}) AS method_no",
        f"last(IF(mark = 'M', token, NULL), true) {RUNNING_WINDOW} AS method_name",
        f"max(IF({_ENDS_STATEMENT}, n_characters, NULL)) {preceding_window} AS n_before_statement",
        "coalesce(lead(n_operators) OVER (PARTITION BY code_id, nesting ORDER BY at), n_in_file) AS n_operators_at_end",
    )


def _filter_method_tokens(tokens: DataFrame) -> DataFrame:
    """Keep the tokens inside a ``method`` and flag whether the next block contains a ``default``."""
    tokens = tokens.where("mark NOT IN ('(', ')') OR condition_line IS NOT NULL")
    has_default = f"IF({OPENS}, bool_or(token = 'default') OVER (PARTITION BY code_id, block.at), NULL)"
    reverse_window = (
        "OVER (PARTITION BY code_id ORDER BY at DESC ROWS UNBOUNDED PRECEDING)"
    )
    with_blocks = (
        with_enclosing_scope(
            tokens, "block", OPENS, CLOSES, f"{OPENS_METHOD} AS is_method"
        )
        .withColumn("has_default", F.expr(has_default))
        .withColumn(
            "next_block_has_default",
            F.expr(f"last(has_default, true) {reverse_window}"),
        )
    )
    closes_method = f"{CLOSES} AND block.is_method IS TRUE"
    with_methods = with_enclosing_scope(
        with_blocks, "method", OPENS_METHOD, closes_method, "method_no", "method_name"
    )
    return with_methods.where("method IS NOT NULL")
