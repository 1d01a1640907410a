"""Lexical metrics for Java source code.

:func:`normalize_code` strips comments and literal contents; functions with a ``code`` parameter expect its output.
A token is a single-line literal, a word (Unicode letters, digits, ``_`` and ``$``), ``&&``, ``||`` or any other single
non-whitespace character. Several patterns start with a lookahead for their first character, purely as an optimization.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CHARACTER = r"[\p{L}\p{N}_$]"
WORD = rf"{WORD_CHARACTER}++"
# JVM lookbehind only steps over whole code points if the pattern itself contains a supplementary (non-BMP) character.
WORD_START = "(?<![\\p{L}\\p{N}_$\U00010000])"
WORD_END = rf"(?!{WORD_CHARACTER})"
ANNOTATION = rf"@{WORD}(?:\.{WORD})*+(?:\s?\([^()]*+\))?"
TYPE_ARGUMENTS = r"<(?:[^<>]++|<(?:[^<>]++|<[^<>]*+>)*+>)*+>"

_STRING = r'(")(?:[^"\\\n]++|\\[^\n])*+"'
_CHARACTER = r"(')(?:[^'\\\n]++|\\[^\n])*+'"
_LINE_COMMENT = r"//[^\n]*+"
_BLOCK_COMMENT = r"/\*(?:[^*\n]++|\*(?!/))*+(\n)?(?:[^*]++|\*(?!/))*+(?:\*/)?"
# Group 2 is the token, or empty at the end of the file.
_GAP_AND_TOKEN = rf"(?U)(?:\s++|{_LINE_COMMENT}|{_BLOCK_COMMENT})*+({WORD}|{_STRING}|{_CHARACTER}|&&|\|\||\S|\z)"
_DOTTED_NAME = rf"{WORD}(?:\s?\.\s?{WORD})*+"


def keyword_pattern(*words: str) -> str:
    """Build a regex that matches any of ``words`` as a whole token."""
    alternation = "|".join(words)
    return rf"(?=[{''.join(sorted({word[0] for word in words}))}]){WORD_START}(?:{alternation}){WORD_END}"


_NOT_A_METHOD = rf"(?:if|for|while|switch|catch|try|synchronized){WORD_END}"
_NOT_CALLED = rf"(?<!\.)(?<!\.\s)(?<!{WORD_START}new\s)"

# A method or constructor header up to its opening brace. Group 1 is the name and group 2 the parameters.
METHOD_HEADER = (
    rf"{WORD_START}(?={WORD}\s?\(){_NOT_CALLED}(?!{_NOT_A_METHOD})({WORD})\s?\(([^()]*+)\)"
    rf"\s?(?:throws{WORD_END}[\p{{L}}\p{{N}}_$.,\s]*+)?\{{"
)


def normalize_code(content: Column | str) -> Column:
    """Strip comments and literal contents from the source, preserving which tokens share a line.

    Each literal is reduced to its opening quote, and each run of whitespace collapses to one newline if it
    contained any, otherwise to one space. Null is treated as an empty file.
    """
    literal_or_comment = (
        rf"""(?=["'/])(?:{_STRING}|{_CHARACTER}|{_LINE_COMMENT}|{_BLOCK_COMMENT})"""
    )
    code = F.regexp_replace(
        F.coalesce(content, F.lit("")), literal_or_comment, "$1$2$3 "
    )
    return F.regexp_replace(
        F.regexp_replace(code, r"(?U)[\s&&[^\n]]+", " "), r" ?\n[ \n]*", "\n"
    )


def tokens(content: Column | str) -> Column:
    """Tokenize the raw source, preserving the text of literals."""
    return F.array_remove(F.regexp_extract_all(content, F.lit(_GAP_AND_TOKEN), 2), "")


def token_line_numbers(content: Column | str) -> Column:
    """Return the 1-based line number of each token from :func:`tokens`, followed by that of the end of the file."""

    def to_newlines_and_marker(match: Column) -> Column:
        n_newlines = F.octet_length(match) - F.octet_length(
            F.replace(match, F.lit("\n"))
        )
        return F.concat(F.repeat(F.lit("\n"), n_newlines), F.lit("."))

    token_markers = F.array_join(
        F.transform(
            F.regexp_extract_all(content, F.lit(_GAP_AND_TOKEN), 0),
            to_newlines_and_marker,
        ),
        "",
    )
    return F.flatten(
        F.transform(
            F.split(token_markers, "\n"),
            lambda line, index: F.array_repeat(index + 1, F.length(line)),
        )
    )


def token_count(code: Column | str) -> Column:
    """Count the tokens."""
    return F.regexp_count(code, F.lit(rf"{WORD}|&&|\|\||[^ \n]")).cast("bigint")


def code_lines(code: Column | str) -> Column:
    """Count the lines that contain at least one token."""
    return F.regexp_count(code, F.lit(r"[^ \n][^\n]*+")).cast("bigint")


def count_decision_points(code: Column | str) -> Column:
    """Count the decision points: ``if``, ``for``, ``while``, ``case``, ``catch``, ``&&``, ``||``, ``?``."""
    decision_pattern = (
        keyword_pattern("if", "for", "while", "case", "catch") + r"|&&|\|\||\?"
    )
    return F.regexp_count(code, F.lit(f"(?=[ifwc&|?])(?:{decision_pattern})")).cast(
        "bigint"
    )


def method_names(code: Column | str) -> Column:
    """Extract the names of methods and constructors that have a body, in source order."""
    return F.regexp_extract_all(code, F.lit(METHOD_HEADER), 1)


def _remove_whitespace(name: Column) -> Column:
    return F.translate(name, " \n", "")


def declared_package(code: Column | str) -> Column:
    """Extract the dotted name from the first ``package`` statement, or null if there is none."""
    name = F.regexp_extract(
        code, rf"{keyword_pattern('package')}\s({_DOTTED_NAME})\s?;", 1
    )
    return F.nullif(_remove_whitespace(name), F.lit(""))


def imports(code: Column | str) -> Column:
    """Extract the distinct non-static imports, such as ``a.b.Type`` or ``a.b.*``."""
    import_pattern = (
        rf"{keyword_pattern('import')}\s({_DOTTED_NAME}(?:\s?\.\s?\*)?)\s?;"
    )
    return F.array_distinct(
        F.transform(
            F.regexp_extract_all(code, F.lit(import_pattern)), _remove_whitespace
        )
    )


def qualifier(dotted_name: Column | str) -> Column:
    """Return the part before the last dot, such as the package of an import. Empty if the name has no dot."""
    return F.regexp_extract(dotted_name, r"\A(.*)\.", 1)
