"""Detect renamed and moved files by content similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codestrata.operators.matching import (
    OVERLAP_RATIO_SQL,
    MatchingLimits,
    Similarity,
    pair_by_similarity,
)
from codestrata.runtime import materialize
from codestrata.schemas import CHANGE_KEY, COMMIT_KEY

MIN_SIMILARITY = 0.5

_SIDES = "stack(2, false, old_path, text_before, true, new_path, text_after) AS (is_new, path, text)"
_DISTINCT_LINES = r"array_remove(array_distinct(transform(split(text, '\n'), line -> btrim(line, ' \t\r'))), '')"
_TIEBREAK_ORDER = ("old.path", "new.path", "old.file_no", "new.file_no")


def detect_renamed_files(
    revisions: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    effort: MatchingLimits = MatchingLimits(),
) -> DataFrame:
    """Return each file removed from its path in a commit with its matching new file, or nulls if there is none.

    The ``similarity`` of two files is the number of distinct, trimmed, non-empty lines they share, divided by the
    number of such lines in the longer file. The most similar files are matched first, and ties are broken by
    ascending path. It makes no difference whether the exporter classified a change as a rename.
    """
    path_changes = revisions.where("old_path IS DISTINCT FROM new_path").selectExpr(
        *COMMIT_KEY, "file_no", _SIDES
    )
    files = path_changes.where("path IS NOT NULL").selectExpr(
        "*", "struct(path, file_no) AS id", f"{_DISTINCT_LINES} AS elements"
    )
    pairs = pair_by_similarity(
        files,
        COMMIT_KEY,
        Similarity(OVERLAP_RATIO_SQL, min_similarity),
        _TIEBREAK_ORDER,
        effort,
    )
    removed_files = files.where("NOT is_new").selectExpr(*COMMIT_KEY, "id AS old")
    file_cols = (
        f"{side}.{field} AS {side}_{field}"
        for side in ("old", "new")
        for field in ("file_no", "path")
    )
    return removed_files.join(pairs, [*COMMIT_KEY, "old"], "left").selectExpr(
        *COMMIT_KEY, *file_cols, "similarity"
    )


def with_detected_renames(
    revisions: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Merge each deletion and addition matched by :func:`detect_renamed_files` into a single rename revision.

    The rename takes the ``file_no`` of the addition. Revisions with both paths pass through unchanged, without a shuffle.
    """
    is_add_or_delete = F.col("old_path").isNull() != F.col("new_path").isNull()
    adds_and_deletes = revisions.where(is_add_or_delete)
    renames = detect_renamed_files(adds_and_deletes, min_similarity).where(
        "new_file_no IS NOT NULL"
    )
    pairs = materialize(
        renames.selectExpr(*COMMIT_KEY, "old_file_no AS file_no", "new_file_no")
    )
    deletions = adds_and_deletes.join(pairs, CHANGE_KEY)
    rename_sources = deletions.selectExpr(
        *COMMIT_KEY, "new_file_no AS file_no", "struct(old_path, text_before) AS gone"
    )
    old_side_cols = {
        name: F.expr(f"IF(gone IS NULL, {name}, gone.{name})")
        for name in ("old_path", "text_before")
    }
    merged = (
        adds_and_deletes.join(pairs, CHANGE_KEY, "left_anti")
        .join(rename_sources, CHANGE_KEY, "left")
        .withColumns(old_side_cols)
    )
    return revisions.where(~is_add_or_delete).unionByName(merged.drop("gone"))
