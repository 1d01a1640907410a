"""Derive change table rows by diffing the full text of a file before and after a commit."""

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codestrata.frames import compute_once
from codestrata.functions import java, paths, subsequence
from codestrata.functions.subsequence import edits, sources
from codestrata.schemas import WAREHOUSE_SCHEMAS

cloudpickle.register_pickle_by_value(subsequence)

CONTEXT_LINES = 3

_EDIT_FIELDS = ("old_start", "old_stop", "new_start", "new_stop")
_LINE_PATTERN = r"[^\n]*+\n|[^\n]++"
_NO_NEWLINE_MARKER = "\n\\ No newline at end of file\n"
_CHANGE_TYPE_SQL = """'ModificationType.' || CASE
    WHEN old_path IS NULL THEN 'ADD' WHEN new_path IS NULL THEN 'DELETE'
    WHEN old_path <> new_path THEN 'RENAME' ELSE 'MODIFY' END"""


def derive_changes(
    revisions: DataFrame, context_lines: int = CONTEXT_LINES
) -> DataFrame:
    """Convert each revision to a change row with its type, minimal diff and, for ``.java`` files, post-change metrics.

    Rows are processed independently, with no shuffle.
    """
    code = F.when(
        paths.has_java_extension("new_path"), java.normalize_code("text_after")
    )
    code_df = compute_once(with_diff(revisions, context_lines), "code", code)
    derived_columns = {
        "change_type": F.expr(_CHANGE_TYPE_SQL),
        "n_loc": java.code_lines("code"),
        "complexity": java.count_decision_points("code") + F.size("methods"),
        "token_count": java.token_count("code"),
    }
    methods_df = compute_once(
        code_df, "methods", F.coalesce(java.method_names("code"), F.array())
    )
    return methods_df.withColumns(derived_columns).select(
        *WAREHOUSE_SCHEMAS["git_commits_changes"]
    )


def with_diff(revisions: DataFrame, context_lines: int = CONTEXT_LINES) -> DataFrame:
    """Add the unified ``diff`` from ``text_before`` to ``text_after``, and its ``lines_added`` and ``lines_removed``.

    The diff is minimal. Lines are compared exactly, including line endings, and null text is treated as empty. The
    diff has no file headers and is empty for identical texts.
    """
    if context_lines < 0:
        raise ValueError(
            f"the number of context lines cannot be negative, got {context_lines}"
        )
    lines_df = compute_once(
        compute_once(revisions, "old", _split_diff_lines("text_before")),
        "new",
        _split_diff_lines("text_after"),
    )
    return lines_df.withColumn(
        "edits",
        _compute_edits(F.transform("old", _hash_line), F.transform("new", _hash_line)),
    ).selectExpr(
        "* EXCEPT (old, new, edits)",
        f"array_join(transform({_hunks_sql(context_lines)}, hunk -> {_hunk_text_sql(context_lines)}), '') AS diff",
        "aggregate(edits, 0L, (n, edit) -> n + edit.new_stop - edit.new_start) AS lines_added",
        "aggregate(edits, 0L, (n, edit) -> n + edit.old_stop - edit.old_start) AS lines_removed",
    )


def trimmed_line_hashes(text: Column) -> Column:
    """Hash each line after trimming its line ending and surrounding whitespace. Null text yields an empty array."""
    lines = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_LINE_PATTERN), 0)
    return F.transform(lines, lambda line: _hash_line(F.btrim(line, F.lit(" \t\r\n"))))


def map_lines_to_old(old: str, new: str) -> Column:
    """Map each line hash in the array ``new`` to its 0-based index in ``old``, or to null if a minimal diff adds it."""

    def align_batch(old_batch: pa.Array, new_batch: pa.Array) -> pa.Array:
        hash_pairs = (
            [side.values.to_numpy().tolist() for side in pair]
            for pair in zip(old_batch, new_batch)
        )
        return pa.array([sources(*pair) for pair in hash_pairs], pa.list_(pa.int32()))

    return F.arrow_udf(align_batch, "array<int>")(F.coalesce(old, F.array()), new)


def _split_diff_lines(text: str) -> Column:
    """Split text into diff lines, each ending in LF or the "No newline at end of file" marker."""
    lines = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_LINE_PATTERN), 0)
    marker = F.lit(_NO_NEWLINE_MARKER)
    return F.transform(
        lines,
        lambda line: F.when(line.endswith("\n"), line).otherwise(
            F.concat(line, marker)
        ),
    )


def _hash_line(line: Column) -> Column:
    return F.xxhash64(line)


def _compute_edits(old: Column, new: Column) -> Column:
    arrow_type = pa.list_(pa.struct(dict.fromkeys(_EDIT_FIELDS, pa.int32())))

    def diff_batch(old_batch: pa.Array, new_batch: pa.Array) -> pa.Array:
        hash_pairs = (
            [side.values.to_numpy().tolist() for side in pair]
            for pair in zip(old_batch, new_batch)
        )
        return pa.array([edits(*pair) for pair in hash_pairs], arrow_type)

    return F.arrow_udf(
        diff_batch,
        f"array<struct<{', '.join(f'{name}: int' for name in _EDIT_FIELDS)}>>",
    )(old, new)


def _hunks_sql(context_lines: int) -> str:
    """Build SQL that groups edits into hunks when their context lines overlap or are adjacent."""
    is_hunk_start = (
        f"i = 0 OR edit.old_start - edits[i - 1].old_stop > {2 * context_lines:d}"
    )
    starts = (
        f"array_compact(transform(edits, (edit, i) -> IF({is_hunk_start}, i, NULL)))"
    )
    hunks = "transform(starts, (start, i) -> slice(edits, start + 1, coalesce(get(starts, i + 1), size(edits)) - start))"
    return f"transform(array({starts}), starts -> {hunks})[0]"


def _hunk_text_sql(context_lines: int) -> str:
    """Build SQL that renders the header and lines of ``hunk``."""
    first, last = "hunk[0]", "element_at(hunk, -1)"
    n_leading = f"least({context_lines:d}, {first}.old_start)"
    n_trailing = f"least({context_lines:d}, size(old) - {last}.old_stop)"

    def range_sql(side: str) -> str:
        start = f"({first}.{side}_start - {n_leading})"
        length = f"({last}.{side}_stop + {n_trailing} - {start})"
        return f"concat({start} + least({length}, 1), ',', {length})"

    def lines_sql(prefix: str, side: str, start: str, stop: str) -> str:
        return f"array_join(transform(slice({side}, {start} + 1, {stop} - ({start})), line -> '{prefix}' || line), '')"

    unchanged = lines_sql(
        " ",
        "old",
        f"IF(i = 0, edit.old_start - {n_leading}, hunk[i - 1].old_stop)",
        "edit.old_start",
    )
    removed = lines_sql("-", "old", "edit.old_start", "edit.old_stop")
    added = lines_sql("+", "new", "edit.new_start", "edit.new_stop")
    return rf"""concat(
        '@@ -', {range_sql("old")}, ' +', {range_sql("new")}, ' @@\n',
        array_join(transform(hunk, (edit, i) -> concat({unchanged}, {removed}, {added})), ''),
        {lines_sql(" ", "old", f"{last}.old_stop", f"{last}.old_stop + {n_trailing}")})"""
