"""Jobs that derive commit changes from full file contents rather than from exported analysis results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codestrata.detectors.extractions import extractions
from codestrata.detectors.signatures import detect_signature_changes
from codestrata.detectors.structure import detect_structure_changes
from codestrata.detectors.variables import detect_variable_changes
from codestrata.detectors.whole_texts import detect_whole_text_refactorings
from codestrata.frames import ProjectFilter, lookup_join
from codestrata.operators import diffs, links, renames, rework
from codestrata.operators.line_history import LineHistory
from codestrata.operators.method_pairs import MethodPairs
from codestrata.operators.type_pairs import type_pairs
from codestrata.runtime import run_in_parallel
from codestrata.schemas import COMMIT_KEY, WAREHOUSE_SCHEMAS
from codestrata.sources import records
from codestrata.sources.exports import Exports
from codestrata.sources.warehouse import Warehouse


def derive_commit_changes(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    projects: ProjectFilter = None,
    as_history: bool = False,
    find_renames: bool = False,
) -> DataFrame:
    """Derive change rows (change type, minimal diff, line counts and code metrics) from full file contents.

    Overwrites the projects' rows in ``derived_commit_changes`` or, with ``as_history``, in ``git_commits_changes``,
    which all feature jobs read. With ``find_renames``, a deleted and an added file with similar content are merged
    into one rename, so that moving a file does not count all its lines as changed.
    """
    exports = Exports(spark, source_dir, projects)
    revisions_df = _revisions(spark, source_dir, projects)
    changes_df = diffs.derive_changes(
        renames.with_detected_renames(revisions_df) if find_renames else revisions_df
    )
    return _stored(
        changes_df,
        exports,
        warehouse_dir,
        "git_commits_changes" if as_history else "derived_commit_changes",
    )


def derive_refactorings(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    projects: ProjectFilter = None,
    as_history: bool = False,
) -> DataFrame:
    """Detect all 75 refactoring types, from variable renames to package moves, from full file contents.

    Overwrites the projects' rows in ``derived_refactorings`` or, with ``as_history``, in ``refactoring_miner``, which
    all feature jobs read. The commit records determine the order in which packages are populated and emptied.
    """
    exports = Exports(spark, source_dir, projects)
    commits_df = exports["commit_records"].select(*COMMIT_KEY, "commit_seq").distinct()
    refactorings_df = detect_whole_text_refactorings(
        _revisions(spark, source_dir, projects), commits_df
    )
    return _stored(
        refactorings_df,
        exports,
        warehouse_dir,
        "refactoring_miner" if as_history else "derived_refactorings",
    )


def detect_renames(
    spark: SparkSession,
    source_dir: str,
    min_similarity: float = renames.MIN_SIMILARITY,
    projects: ProjectFilter = None,
) -> DataFrame:
    """Detect file renames by matching each commit's deleted and added files on line similarity."""
    return renames.detect_renamed_files(
        _revisions(spark, source_dir, projects), min_similarity
    )


def match_methods(
    spark: SparkSession, source_dir: str, projects: ProjectFilter = None
) -> DataFrame:
    """Match Java methods before and after each commit, identifying those renamed, moved, pulled up or pushed down."""
    return MethodPairs(_revisions(spark, source_dir, projects)).matches()


def signature_refactorings(
    spark: SparkSession, source_dir: str, projects: ProjectFilter = None
) -> DataFrame:
    """Detect each commit's changes to method parameters, return types, exceptions, annotations and access modifiers."""
    edited_methods_df = MethodPairs(_revisions(spark, source_dir, projects)).edited
    return detect_signature_changes(
        edited_methods_df, detect_variable_changes(edited_methods_df)
    )


def variable_refactorings(
    spark: SparkSession, source_dir: str, projects: ProjectFilter = None
) -> DataFrame:
    """Detect parameters, variables and attributes that each commit renames, splits, merges or converts to one another."""
    return detect_variable_changes(
        MethodPairs(_revisions(spark, source_dir, projects)).edited
    )


def extraction_refactorings(
    spark: SparkSession, source_dir: str, projects: ProjectFilter = None
) -> DataFrame:
    """Detect methods, variables and attributes that each commit extracts from or inlines into a method."""
    method_pairs = MethodPairs(_revisions(spark, source_dir, projects))
    return extractions(method_pairs.edited, method_pairs.unpaired)


def type_refactorings(
    spark: SparkSession, source_dir: str, projects: ProjectFilter = None
) -> DataFrame:
    """Detect each commit's renamed, moved or extracted types, and the members it renames or moves between types."""
    method_pairs = MethodPairs(_revisions(spark, source_dir, projects))
    types_df = method_pairs.types()
    return detect_structure_changes(
        *run_in_parallel(
            spark, lambda: type_pairs(types_df), lambda: method_pairs.pairs
        )
    )


def line_origins(
    spark: SparkSession, source_dir: str, projects: ProjectFilter = None
) -> DataFrame:
    """Return the commit and author that last modified each line range of every file on the main branch.

    Lines are tracked across renames, including those exported as a deletion and an addition. A range that predates
    the known revisions has no commit.
    """
    exports = Exports(spark, source_dir, projects)
    authors_df = (
        exports["commit_records"]
        .select(*COMMIT_KEY, "author", "author_date")
        .distinct()
    )
    return lookup_join(
        _build_line_history(exports).current(), authors_df, COMMIT_KEY, "left"
    )


def fault_inducing_commits(
    spark: SparkSession,
    source_dir: str,
    issue_types: Sequence[str] = ("Bug",),
    projects: ProjectFilter = None,
) -> DataFrame:
    """For each commit that references a bug, find the earlier commits that introduced the code lines it replaced."""
    exports = Exports(spark, source_dir, projects)
    commits_df = exports["commit_records"]
    bugs_df = exports["tracker_issues"].where(F.col("type").isin(*issue_types))
    fixes_df = links.link_issues_to_commits(commits_df, bugs_df, "creation_date")
    return rework.find_fault_inducing_commits(
        _build_line_history(exports).replaced(), fixes_df, commits_df
    )


def issue_rework(
    spark: SparkSession, source_dir: str, projects: ProjectFilter = None
) -> DataFrame:
    """Return each issue's time spent with the amount, age and authorship of the code its commits replaced."""
    exports = Exports(spark, source_dir, projects)
    links_df = links.link_issues_to_commits(
        exports["commit_records"], exports["tracker_issues"], "time_spent"
    )
    return rework.compute_issue_rework(
        _build_line_history(exports).replaced(), links_df, exports["commit_records"]
    )


def _build_line_history(exports: Exports) -> LineHistory:
    revisions_df = renames.with_detected_renames(
        records.deduplicate_revisions(exports["file_revisions"])
    )
    return LineHistory(revisions_df, exports["commit_records"])


def _revisions(
    spark: SparkSession, source_dir: str, projects: ProjectFilter
) -> DataFrame:
    return records.deduplicate_revisions(
        Exports(spark, source_dir, projects)["file_revisions"]
    )


def _stored(
    df: DataFrame, exports: Exports, warehouse_dir: str | None, name: str
) -> DataFrame:
    table = Warehouse(exports.spark, warehouse_dir).table(name)
    replace_fn = table.replace_projects if name in WAREHOUSE_SCHEMAS else table.replace
    replace_fn(df, exports.projects_in("file_revisions"))
    return table.read()
