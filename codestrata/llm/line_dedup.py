"""Deduplicate passages across a corpus by finding repeated sliding windows of consecutive lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codestrata.frames import compute_once, lookup_join
from codestrata.keyfilter import build_bloom_filter_condition
from codestrata.llm.documents import WHITESPACE, alias_passthrough_columns, document_key
from codestrata.runtime import materialize

WINDOW_LINES = 3


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Remove the lines reported by :func:`find_repeated_spans` from ``text``, keeping every row.

    Adds or overwrites ``removed_spans`` and ``n_removed_lines``; all other columns pass through unchanged. Null text
    stays null, and a text with all its lines removed becomes empty. Long texts are processed in full, and empty input
    produces empty output. Documents that the Bloom filter rules out are not shuffled.
    """
    aliased_cols, restored_cols = alias_passthrough_columns(
        docs.drop("doc_id", "text", "removed_spans", "n_removed_lines")
    )
    spans = materialize(find_repeated_spans(docs, window_lines))
    keyed_docs = docs.select(document_key(), "doc_id", "text", *aliased_cols)
    is_candidate = build_bloom_filter_condition(spans, ["document"])
    candidates = keyed_docs.where(is_candidate).join(
        spans.hint("shuffle_hash"), "document", "left"
    )
    with_spans = candidates.unionByName(
        keyed_docs.where(~is_candidate), allowMissingColumns=True
    )
    with_lines = compute_once(
        with_spans, "lines", F.expr(r"IF(spans IS NULL, NULL, split(text, '\n'))")
    )
    retained_lines_sql = """zip_with(
        concat(array(0), spans.last_line), concat(spans.first_line, array(size(lines) + 1)),
        (before, after) -> slice(lines, before + 1, after - before - 1))"""
    n_removed_sql = "aggregate(spans, 0, (total, span) -> total + span.last_line - span.first_line + 1)"
    return with_lines.select(
        "doc_id",
        F.expr(
            rf"IF(spans IS NULL, text, array_join(flatten({retained_lines_sql}), '\n')) AS text"
        ),
        *restored_cols,
        F.expr("coalesce(spans, array()) AS removed_spans"),
        F.expr(f"coalesce({n_removed_sql}, 0) AS n_removed_lines"),
    )


def find_repeated_spans(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Return each ``document`` that duplicates earlier text, with the duplicate ``spans`` as 1-based line ranges.

    A window is ``window_lines`` consecutive lines, compared after trimming each line. Blank lines are skipped and are
    removed only if they fall inside a duplicate window. Among identical windows, the first by ``doc_id`` (nulls last)
    and line number is the original; the rest are duplicates, even within the same document. Overlapping or adjacent
    duplicates are merged into one span. A text shorter than a window has no spans. Rows with the same id and text are
    treated as one document, so they are not duplicates of each other.
    """
    windows = materialize(_hash_line_windows(docs, window_lines))
    occurrences = windows.withColumn("place", F.struct("document", "first_line"))
    first_occurrences = occurrences.groupBy("digest").agg(
        F.min("place").alias("original"), F.count("*").alias("n")
    )
    duplicates = lookup_join(
        occurrences, first_occurrences.where("n > 1"), ["digest"]
    ).where("place > original")
    duplicates_by_doc = duplicates.groupBy("document").agg(
        F.expr("sort_array(collect_set(struct(first_line, last_line))) AS w")
    )
    span_starts_sql = "filter(w, (each, i) -> i = 0 OR each.first_line > w[i - 1].last_line + 1).first_line"
    span_ends_sql = "filter(w, (each, i) -> i = size(w) - 1 OR w[i + 1].first_line > each.last_line + 1).last_line"
    span_sql = "(first, last) -> struct(first AS first_line, last AS last_line)"
    return duplicates_by_doc.selectExpr(
        "document", f"zip_with({span_starts_sql}, {span_ends_sql}, {span_sql}) AS spans"
    )


def _hash_line_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return the ``document``, ``first_line``, ``last_line`` and 128-bit ``digest`` of every window."""

    def to_line_struct(line: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).alias("number"),
            F.btrim(line, F.lit(WHITESPACE)).alias("content"),
        )

    lines = F.filter(
        F.transform(F.split("text", r"\n"), to_line_struct),
        lambda line: line.content != "",
    )
    digest_sql = rf"unhex(left(sha2(array_join(slice(lines, i + 1, {window_lines:d}).content, '\n'), 256), 32))"
    window_sql = f"(last, i) -> struct(lines[i].number AS first_line, last.number AS last_line, {digest_sql} AS digest)"
    return compute_once(docs.select(document_key(), "text"), "lines", lines).selectExpr(
        "document",
        f"inline(transform(slice(lines, {window_lines:d}, size(lines)), {window_sql}))",
    )
