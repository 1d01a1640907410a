"""Column expressions for labels, issue keys, string-encoded lists, and diffs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISSUE_KEY = r"\w+-\d+"
_WORD_CHARACTERS = r"\p{L}\p{N}_"
_LIST_ENTRY = r"""(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|None)"""


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings, which the exports use for missing values, to null."""
    return F.nullif(text, F.lit(""))


def label_name(label: Column | str) -> Column:
    """The column name for a detector's label: ``Extract Method`` becomes ``extract_method``."""
    return F.replace(F.lower(label), F.lit(" "), F.lit("_"))


def parse_digits(text: Column | str) -> Column:
    """Parse a digits-only string as a bigint; return null for anything else, such as ``2h``."""
    return F.regexp_substr(text, F.lit(r"\A[0-9]+\z")).try_cast("bigint")


def split_on_white_space(text: Column | str) -> Column:
    """Split a string on Unicode whitespace; return an empty array for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"(?U)\S+"), 0)


def issue_number(issue_key: Column | str) -> Column:
    """Extract the number after the first hyphen of an issue key; return null unless it is all digits."""
    return F.regexp_extract(issue_key, r"\A[^-]*-([0-9]+)\z", 1).try_cast("bigint")


def normalize_issue_key(issue_key: Column | str) -> Column:
    """Normalize an issue key to match the output of :func:`extract_issue_keys`; return null if it is malformed."""
    return F.upper(F.regexp_substr(issue_key, F.lit(rf"\A{_ISSUE_KEY}\z")))


def extract_issue_keys(message: Column | str) -> Column:
    """Extract the distinct issue keys that appear as whole words in a message, in upper case.

    Keys are captured in a lookahead because they can overlap: ``AB-2-3`` yields ``AB-2`` and ``2-3``.
    """
    pattern = rf"(?:\A|[^{_WORD_CHARACTERS}])(?=({_ISSUE_KEY})(?![{_WORD_CHARACTERS}]))"
    return F.array_distinct(
        F.transform(F.regexp_extract_all(message, F.lit(pattern)), F.upper)
    )


def count_diff_lines(lines_col: str, sign: str) -> Column:
    """Count the unified diff lines in an array that start with ``sign`` (``+`` or ``-``), excluding file headers."""
    predicate = f"startswith(line, '{sign}') AND NOT startswith(line, '{sign * 3}')"
    return F.expr(
        f"bigint(coalesce(array_size(filter({lines_col}, line -> {predicate})), 0))"
    )


def format_list(entries: Column | str) -> Column:
    """Format an array of strings as a list literal like ``['a', 'b']``."""

    def quote_entry(entry: Column) -> Column:
        escaped = F.regexp_replace(entry, r"['\\]", r"\\$0")
        return F.coalesce(F.concat(F.lit("'"), escaped, F.lit("'")), F.lit("None"))

    return F.concat(
        F.lit("["), F.array_join(F.transform(entries, quote_entry), ", "), F.lit("]")
    )


def parse_list(text: Column | str) -> Column:
    """Parse a list literal like ``['a', "b's"]`` into an array of strings; return null if it is malformed."""

    def unquote_entry(literal: Column) -> Column:
        return F.when(
            literal != "None",
            F.regexp_replace(literal, r"""(?s)\A.|\\([\\'"])|.\z""", "$1"),
        )

    is_well_formed = F.rlike(
        text, F.lit(rf"(?s)\A\[ *(?:{_LIST_ENTRY}(?: *, *{_LIST_ENTRY})*+ *)?\]\z")
    )
    return F.when(
        is_well_formed,
        F.transform(
            F.regexp_extract_all(text, F.lit(f"(?s){_LIST_ENTRY}"), 0), unquote_entry
        ),
    )
