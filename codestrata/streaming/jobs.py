"""Streaming jobs. Each consumes the exports in ``source_dir`` and returns its table once it has caught up.

Rerunning a job with the same ``warehouse_dir`` resumes from its checkpoint and processes only new files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from codestrata.frames import lookup_join
from codestrata.operators import features
from codestrata.plans.refreshing import QUARANTINE_TABLE
from codestrata.plans.restoring import load_extracts, build_load_report
from codestrata.plans.tables import DerivedTables
from codestrata.runtime import run_in_parallel, materialize
from codestrata.schemas import (
    COMMIT_KEY,
    ISSUE_KEY,
    LINK_KEY,
    WAREHOUSE_SCHEMAS,
    parse_schema,
)
from codestrata.sources import commit_feed, extracts, issue_pages
from codestrata.sources.exports import Exports
from codestrata.sources.extracts import EXTRACT_KEY, EXTRACT_KINDS
from codestrata.sources.warehouse import Warehouse
from codestrata.streaming import state
from codestrata.streaming.runner import Pace, run_stream

AVAILABLE_NOW = Pace()


def stream_commit_feed(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest delivery of each commit in the feed into ``live_commits``, and quarantine invalid lines."""
    warehouse = Warehouse(spark, warehouse_dir)
    commits_table = warehouse.table(
        "live_commits",
        WAREHOUSE_SCHEMAS["git_commits"] | parse_schema("feed_id bigint"),
    )
    feed_df = Exports(spark, source_dir).stream("commit_feed", pace.files_per_batch)

    def write_batch(batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        run_in_parallel(
            spark,
            lambda: commits_table.upsert(batch_df.where("reason IS NULL"), COMMIT_KEY),
            lambda: warehouse.table(QUARANTINE_TABLE).upsert(
                commit_feed.get_invalid_deliveries(batch_df), ["feed_id"]
            ),
        )

    latest_df = state.track_latest_deliveries(
        commit_feed.parse_deliveries(feed_df).drop("modified_files")
    )
    run_stream(latest_df, warehouse, "live_commits", write_batch, pace)
    return commits_table.read()


def stream_issue_links(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Add each link to ``git_commit_jira`` once its commit and its issue have both arrived, in either order."""
    exports = Exports(spark, source_dir)
    commits_df, issues_df = (
        exports.stream(name, pace.files_per_batch)
        for name in ("commit_records", "tracker_issues")
    )
    return _stream_to_table(
        state.join_commits_to_issues(commits_df, issues_df),
        warehouse_dir,
        "git_commit_jira",
        LINK_KEY,
        pace,
        "append",
    )


def stream_issue_commit_metrics(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update each issue's changed-line totals as file changes arrive, using a snapshot of the links taken at startup.

    The stream pre-aggregates per commit, so even a very large commit joins the links as a single row. Each
    micro-batch then recomputes the totals of the issues linked to the commits it updated.
    """
    tables = DerivedTables(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    released_links_df = materialize(
        features.join_links_to_releases(
            tables.git_commit_jira, tables.git_commit_release
        )
    )
    churn_df = state.aggregate_commit_churn(
        tables.exports.stream("modified_files", pace.files_per_batch)
    )
    churn_table = warehouse.table("live_commit_churn", dict(churn_df.dtypes))
    metrics_table = warehouse.table(
        "live_issue_commit_metrics",
        dict(features.issue_commit_metrics(released_links_df, churn_df).dtypes),
    )

    def write_batch(batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        churn_table.upsert(batch_df, COMMIT_KEY)
        affected_issues_df = (
            lookup_join(released_links_df, batch_df, COMMIT_KEY, "left_semi")
            .select(*ISSUE_KEY)
            .distinct()
        )
        affected_links_df = lookup_join(
            released_links_df, affected_issues_df, ISSUE_KEY, "left_semi"
        )
        metrics_table.upsert(
            features.issue_commit_metrics(affected_links_df, churn_table.read()),
            ISSUE_KEY,
        )

    run_stream(churn_df, warehouse, "live_commit_churn", write_batch, pace)
    return metrics_table.read()


def stream_issue_state(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track the latest state and the newly logged time of each issue as tracker pages arrive."""
    pages_df = Exports(spark, source_dir).stream("issue_pages", pace.files_per_batch)
    # Repartition first: a micro-batch is often a single file, and page parsing is the bottleneck.
    observations_df = issue_pages.parse_issue_observations(
        pages_df.repartition(spark.sparkContext.defaultParallelism, "page_id")
    )
    return _stream_to_table(
        state.track_issue_states(observations_df),
        warehouse_dir,
        "live_issue_states",
        ISSUE_KEY,
        pace,
    )


def stream_weekly_activity(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count each project's commits, merges and authors per week as commits arrive."""
    commits_df = Exports(spark, source_dir).stream(
        "commit_records", pace.files_per_batch
    )
    return _stream_to_table(
        state.aggregate_weekly_activity(commits_df),
        warehouse_dir,
        "live_weekly_activity",
        state.WEEK_KEY,
        pace,
    )


def stream_extract_loads(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Load incoming extracts that are newer than the active ones, and return a load report for the active extracts."""
    warehouse = Warehouse(spark, warehouse_dir)
    active_extracts_table = warehouse.table(
        "extracts_in_force",
        parse_schema(
            "project_name string, kind string, file_name string, staged_at timestamp_ntz"
        ),
    )

    def write_batch(batch_df: DataFrame) -> None:
        loaded_df = active_extracts_table.read().selectExpr(
            *EXTRACT_KEY, "staged_at AS loaded_stamp"
        )
        candidates_df = extracts.get_latest_extracts(batch_df.drop("content")).join(
            loaded_df, EXTRACT_KEY, "left"
        )
        newer_df = materialize(
            candidates_df.where("(staged_at <= loaded_stamp) IS NOT TRUE")
        )
        kinds_to_load = {
            row.kind for row in newer_df.select("kind").distinct().collect()
        }
        if kinds_to_load:
            extracts_df = newer_df.join(
                batch_df.select("file_name", "content"), "file_name"
            )
            load_extracts(
                warehouse,
                extracts_df,
                [kind for kind in EXTRACT_KINDS if kind.name in kinds_to_load],
            )
            # Record the load last, so a batch replayed after a failure still treats its extracts as newer.
            active_extracts_table.upsert(newer_df, EXTRACT_KEY)

    staged_df = Exports(spark, source_dir).stream(
        "staged_extracts", pace.files_per_batch
    )
    run_stream(
        extracts.identify_extracts(staged_df),
        warehouse,
        "extracts_in_force",
        write_batch,
        pace,
        "append",
    )
    return build_load_report(warehouse, active_extracts_table.read())


def _stream_to_table(
    updates_df: DataFrame,
    warehouse_dir: str | None,
    name: str,
    key: Sequence[str],
    pace: Pace,
    output_mode: str = "update",
) -> DataFrame:
    warehouse = Warehouse(updates_df.sparkSession, warehouse_dir)
    table = warehouse.table(name, dict(updates_df.dtypes))
    run_stream(
        updates_df,
        warehouse,
        name,
        lambda batch_df: table.upsert(batch_df, key),
        pace,
        output_mode,
    )
    return table.read()
