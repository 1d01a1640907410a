"""Clean project declarations and exported git and issue tracker records into table rows.

Exports contain duplicates. Rows are deduplicated by key, which Spark starts with a map-side partial aggregation,
so even a heavily duplicated row is shuffled only once per input partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codestrata.frames import first_row_per_key
from codestrata.functions.paths import forward_slashes
from codestrata.functions.text import count_diff_lines, null_if_empty
from codestrata.functions.times import format_commit_time
from codestrata.keyfilter import drop_sparse_duplicates
from codestrata.schemas import (
    CHANGE_KEY,
    COMMIT_KEY,
    ISSUE_KEY,
    PROJECT_KEY,
    WAREHOUSE_SCHEMAS,
)


def get_latest_declarations(declarations_df: DataFrame) -> DataFrame:
    """Return the latest declaration for each project."""
    return first_row_per_key(declarations_df, PROJECT_KEY, "declaration_id DESC")


def projects(declarations_df: DataFrame) -> DataFrame:
    """Return one row per declared project, with its repository and issue tracker links."""
    return get_latest_declarations(declarations_df).selectExpr(
        "project_name",
        "nullif(repo_link, '') AS git_link",
        "nullif(jira_link, '') AS jira_link",
    )


def with_merge_flag(commits_df: DataFrame) -> DataFrame:
    """Add a ``merge`` flag that is true for commits with multiple parents."""
    return commits_df.withColumn("merge", F.expr("coalesce(size(parents) > 1, false)"))


def with_local_times(commits_df: DataFrame) -> DataFrame:
    """Add ``author_local`` and ``committer_local``, each timestamp formatted in its own time zone."""
    return commits_df.withColumns(
        {
            f"{role}_local": format_commit_time(
                f"{role}_date", F.col(f"{role}_timezone")
            )
            for role in ("author", "committer")
        }
    )


def commits(commit_records_df: DataFrame) -> DataFrame:
    """Return deduplicated commits in the ``git_commits`` schema."""
    return (
        with_merge_flag(commit_records_df)
        .dropDuplicates(COMMIT_KEY)
        .selectExpr(*WAREHOUSE_SCHEMAS["git_commits"])
    )


def to_change_rows(modified_files_df: DataFrame) -> DataFrame:
    """Normalize the paths of modified files and count the lines added and removed in each diff."""
    line_counts = {
        "lines_added": count_diff_lines("lines", "+"),
        "lines_removed": count_diff_lines("lines", "-"),
    }
    diff_lines_df = _with_normalized_paths(modified_files_df).withColumn(
        "lines", F.split("diff", "\n")
    )
    return diff_lines_df.withColumns(line_counts).selectExpr(
        *WAREHOUSE_SCHEMAS["git_commits_changes"]
    )


def deduplicate_changes(modified_files_df: DataFrame) -> DataFrame:
    """Deduplicate file changes and convert them to table rows. Diffs of non-duplicate rows are not shuffled."""
    return to_change_rows(drop_sparse_duplicates(modified_files_df, CHANGE_KEY))


def deduplicate_revisions(file_revisions_df: DataFrame) -> DataFrame:
    """Deduplicate file revisions and normalize their paths. Contents of non-duplicate rows are not shuffled."""
    return _with_normalized_paths(drop_sparse_duplicates(file_revisions_df, CHANGE_KEY))


def _with_normalized_paths(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: null_if_empty(forward_slashes(name))
            for name in ("old_path", "new_path")
        }
    )


def deduplicate_issues(issues_df: DataFrame) -> DataFrame:
    """Deduplicate issues by key."""
    return issues_df.dropDuplicates(ISSUE_KEY)
