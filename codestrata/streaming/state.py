"""Stateful transformations whose final result is independent of input order and batching.

No watermark is used, because historical data can arrive months late and must never be dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codestrata.functions.times import week_start
from codestrata.operators import links
from codestrata.operators.changes import LINE_TOTAL_AGGS, filter_java_changes
from codestrata.schemas import CHANGE_KEY, COMMIT_KEY, ISSUE_KEY, LINK_KEY, PROJECT_KEY
from codestrata.sources import records

WEEK_KEY = [*PROJECT_KEY, "week_start"]

# AQE cannot handle skew in streaming joins, so the references to each issue are salted across this many keys.
_CITATION_SALT_BUCKETS = 1024


def track_latest_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Keep the latest delivery of each commit. Invalid lines are keyed by ``feed_id``, so they pass through."""
    key_exprs = [f"IF(reason IS NULL, {name}, NULL)" for name in COMMIT_KEY] + [
        "IF(reason IS NULL, NULL, feed_id)"
    ]
    latest_expr = f"max_by(struct({', '.join(deliveries_df.columns)}), struct(received_at, feed_id)) AS latest"
    key_cols = (
        F.expr(f"{key_expr} AS key_{index}") for index, key_expr in enumerate(key_exprs)
    )
    return deliveries_df.groupBy(*key_cols).agg(F.expr(latest_expr)).select("latest.*")


def join_commits_to_issues(commits_df: DataFrame, issues_df: DataFrame) -> DataFrame:
    """Join the commit and issue streams, emitting each link once, as soon as both sides have arrived.

    Each issue is replicated only to the salt values its references use, so only frequently referenced issues are
    stored under many state keys.
    """
    references_df = links.extract_issue_references(commits_df).withColumn(
        "salt", F.expr(f"pmod(hash(commit_hash), {_CITATION_SALT_BUCKETS})")
    )
    linkable_issues_df = links.get_linkable_issues(
        issues_df.select(*ISSUE_KEY)
    ).distinct()
    salted_key = [*links.ISSUE_REFERENCE_KEY, "salt"]
    salted_issues_df = (
        references_df.select(*salted_key)
        .distinct()
        .join(linkable_issues_df, links.ISSUE_REFERENCE_KEY)
    )
    return references_df.distinct().join(salted_issues_df, salted_key).select(*LINK_KEY)


def aggregate_commit_churn(modified_files_df: DataFrame) -> DataFrame:
    """Compute each commit's running ``lines_added``, ``lines_removed`` and ``n_changes`` over Java files."""
    return (
        filter_java_changes(records.to_change_rows(modified_files_df))
        .select(*CHANGE_KEY, "lines_added", "lines_removed")
        .dropDuplicates(CHANGE_KEY)
        .groupBy(*COMMIT_KEY)
        .agg(*map(F.expr, LINE_TOTAL_AGGS))
    )


def track_issue_states(observations_df: DataFrame) -> DataFrame:
    """Track each issue's latest state and the time logged on it since its first observation."""
    sort_key = "struct(fetched_at, page_id, row_no)"
    return (
        observations_df.groupBy(*ISSUE_KEY)
        .agg(
            F.expr(
                f"max_by(struct(resolution, update_date, time_spent, fetched_at), {sort_key}) AS last"
            ),
            F.expr(f"min_by(coalesce(time_spent, 0), {sort_key}) AS first_time_spent"),
            F.expr("count(*) AS n_sightings"),
        )
        .selectExpr(
            *ISSUE_KEY,
            "last.resolution",
            "last.update_date",
            "last.time_spent",
            "last.fetched_at AS last_fetched_at",
            "n_sightings",
            "coalesce(last.time_spent, 0) - first_time_spent AS time_added",
        )
    )


def aggregate_weekly_activity(commits_df: DataFrame) -> DataFrame:
    """Compute running counts of commits, merges and distinct authors per project and UTC week.

    Streaming aggregations do not support distinct counts, so each commit is unpivoted into a commit row and an
    author row. These are deduplicated and then counted, which avoids keeping an unbounded set in any state row.
    """
    unpivoted_df = commits_df.withColumn(
        "week_start", week_start("author_date")
    ).selectExpr(
        *WEEK_KEY,
        "stack(2, IF(size(parents) > 1, 'merge', 'plain'), commit_hash, 'author', author) AS (kind, name)",
    )
    return (
        unpivoted_df.where("name IS NOT NULL")
        .distinct()
        .groupBy(*WEEK_KEY)
        .agg(
            F.expr("count_if(kind <> 'author') AS n_commits"),
            F.expr("count_if(kind = 'merge') AS n_merges"),
            F.expr("count_if(kind = 'author') AS n_authors"),
        )
    )
