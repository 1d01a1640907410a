"""Detect package-level refactorings, which cannot be identified from a single diff.

Moving classes only counts as a package change if the source folder is left with no classes. This is checked with a
running count of the classes in each folder over the commit history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codestrata.detectors.rules import Rule, apply_rules
from codestrata.frames import lookup_join
from codestrata.functions import paths
from codestrata.operators.changes import deduplicate_changes
from codestrata.operators.running import magnitude_block, sum_before
from codestrata.runtime import materialize
from codestrata.schemas import COMMIT_KEY, PROJECT_KEY

_FOLDER_KEY = [*PROJECT_KEY, "folder"]

# The effort dataset has one feature for all three rules, so they share a label.
PACKAGE_RULES = (
    Rule(
        "Change Package", "to_sibling AND NOT is_split", "{folder} renamed to {target}"
    ),
    Rule(
        "Change Package",
        "NOT to_sibling AND NOT is_split",
        "{folder} moved to {target}",
    ),
    Rule("Change Package", "is_split", "{folder} split into {target} and others"),
)


def package_refactorings(changes: DataFrame, commits: DataFrame) -> DataFrame:
    """Find folders that a commit empties by moving classes to other packages, reported at the first moved file.

    A package is renamed if its classes move to one sibling folder, moved if they go to one non-sibling folder, and
    split if they go to several. ``commits`` provides each commit's ``commit_seq``. Classes that never appear in
    ``changes`` are unknown and are not counted.
    """
    class_changes = changes.withColumns(
        {name: _class_path_or_null(name) for name in ("old_path", "new_path")}
    )
    events = deduplicate_changes(
        class_changes.where("coalesce(old_path, new_path) IS NOT NULL"),
        "old_path",
        "new_path",
    )
    events = materialize(
        _drop_subsequent_edits(lookup_join(events, commits, COMMIT_KEY))
    )
    moves = (
        events.where(
            paths.folder_below_root("old_path") != paths.folder_below_root("new_path")
        )
        .withColumns(
            {"folder": paths.folder("old_path"), "target": paths.folder("new_path")}
        )
        .groupBy(*COMMIT_KEY, "commit_seq", "folder")
        .agg(
            *map(
                F.expr,
                [
                    "min(old_path) AS path",
                    "min(target) AS target",
                    "min(target) < max(target) AS is_split",
                ],
            )
        )
        .withColumn("to_sibling", paths.folder("folder") == paths.folder("target"))
    )
    emptied_folders = moves.join(
        _folder_sizes(events).where("n_classes = 0"), [*_FOLDER_KEY, "commit_seq"]
    )
    return apply_rules(emptied_folders, PACKAGE_RULES, *COMMIT_KEY, "path")


def _class_path_or_null(path_col: str) -> Column:
    return F.when(paths.is_java_class_file(path_col), F.col(path_col))


def _drop_subsequent_edits(events: DataFrame) -> DataFrame:
    """Keep only the first in-place edit of each class. It proves the class existed, and edits never change folder size.

    All other events tie for rank 1 and are kept. Spark also applies the rank limit before the shuffle.
    """
    order_sql = "IF(old_path = new_path, commit_seq, NULL)"
    rank = F.expr(
        f"rank() OVER (PARTITION BY project_name, old_path, new_path ORDER BY {order_sql})"
    )
    return events.withColumn("rank", rank).where("rank = 1").drop("rank")


def _folder_sizes(events: DataFrame) -> DataFrame:
    """Compute ``n_classes`` for each folder after each ``commit_seq`` that touches it.

    A class whose first change does not create it is assumed to predate the recorded history.
    """
    path_deltas = events.selectExpr(
        *PROJECT_KEY,
        "commit_seq",
        "stack(2, old_path, -1, new_path, 1) AS (path, gain)",
    )
    path_deltas = path_deltas.where("path IS NOT NULL").withColumn(
        "folder", paths.folder("path")
    )
    initial_counts = (
        path_deltas.groupBy(*_FOLDER_KEY, "path")
        .agg(F.expr("min(struct(commit_seq, gain)).gain < 0 AS is_older"))
        .groupBy(*_FOLDER_KEY)
        .agg(F.count_if("is_older").alias("n_older"))
    )
    folder_deltas = path_deltas.groupBy(*_FOLDER_KEY, "commit_seq").agg(
        F.sum("gain").alias("gain")
    )
    running_totals = sum_before(
        folder_deltas,
        "gain",
        _FOLDER_KEY,
        magnitude_block("commit_seq"),
        ["commit_seq"],
    )
    return lookup_join(running_totals, initial_counts, _FOLDER_KEY).selectExpr(
        *_FOLDER_KEY, "commit_seq", "n_older + sum_before + gain AS n_classes"
    )
