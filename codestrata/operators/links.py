"""Link issues to the commits that reference them, and search commit messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codestrata.frames import union_all
from codestrata.functions.text import normalize_issue_key, extract_issue_keys
from codestrata.operators.merge import compare_keys
from codestrata.schemas import COMMIT_KEY, ISSUE_KEY, LINK_KEY, PROJECT_KEY

ISSUE_REFERENCE_KEY = [*PROJECT_KEY, "cited_key"]


def extract_issue_references(commits: DataFrame) -> DataFrame:
    """Return one row for each token in a commit message that matches the issue key format."""
    return commits.select(
        *COMMIT_KEY, F.explode(extract_issue_keys("commit_message")).alias("cited_key")
    )


def get_linkable_issues(issues: DataFrame) -> DataFrame:
    """Return the issues a message can reference, with keys normalized as in :func:`extract_issue_references`."""
    return issues.withColumn("cited_key", normalize_issue_key("issue_key")).where(
        "cited_key IS NOT NULL"
    )


def link_issues_to_commits(
    commits: DataFrame, issues: DataFrame, *issue_columns: str
) -> DataFrame:
    """Link each issue to the commits in its project whose message contains its key as a whole word, ignoring case.

    Keys are extracted from each message once and equi-joined, which avoids both a cross join and shuffling the
    messages. Duplicate rows on either side do not affect the result. ``issue_columns`` are passed through.
    """
    linkable_issues = get_linkable_issues(
        issues.select(*ISSUE_KEY, *issue_columns)
    ).distinct()
    return (
        extract_issue_references(commits)
        .join(linkable_issues, ISSUE_REFERENCE_KEY)
        .select(*LINK_KEY, *issue_columns)
        .distinct()
    )


def compute_incremental_links(
    commits: DataFrame,
    issues: DataFrame,
    incoming_commits: DataFrame,
    incoming_issues: DataFrame,
) -> DataFrame:
    """Return the links that involve an incoming commit or issue.

    Incoming commits replace those with the same hash and are relinked from scratch. The remaining commits are joined
    to the incoming issues only, so one side of every join is as small as the incoming batch.
    """
    all_issues = issues.select(*ISSUE_KEY).unionByName(
        incoming_issues.select(*ISSUE_KEY)
    )
    existing_commit_links = link_issues_to_commits(commits, incoming_issues).join(
        incoming_commits, COMMIT_KEY, "left_anti"
    )
    return link_issues_to_commits(incoming_commits, all_issues).unionByName(
        existing_commit_links
    )


def diff_links(
    stored_links: DataFrame, incremental_links: DataFrame, incoming_commits: DataFrame
) -> DataFrame:
    """Return the links to be ``added`` to or ``removed`` from ``stored_links``.

    ``incremental_links`` is the output of :func:`compute_incremental_links`.
    """
    affected_links = union_all(
        [
            stored_links.join(incoming_commits, COMMIT_KEY, "left_semi"),
            stored_links.join(incremental_links, LINK_KEY, "left_semi"),
        ]
    )
    link_statuses = compare_keys(
        affected_links,
        incremental_links,
        LINK_KEY,
        only_old="removed",
        both="kept",
        only_new="added",
    )
    return link_statuses.where("status <> 'kept'")


def search_commits(commits: DataFrame, pattern: str) -> DataFrame:
    """Return the commits whose message contains a case-insensitive match for a regex, with the first match."""
    unicode_pattern = f"(?iU){pattern}"
    return (
        commits.where(F.col("commit_message").rlike(unicode_pattern))
        .select(*COMMIT_KEY, "commit_message")
        .distinct()
        .withColumn(
            "matched_text", F.regexp_extract("commit_message", unicode_pattern, 0)
        )
    )
