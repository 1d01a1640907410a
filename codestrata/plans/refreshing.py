"""Incrementally refresh warehouse tables from the commit feed and the saved issue tracker pages.

A table missing from the warehouse is first initialised from the exports. Each refresh then writes only the
changes and commits atomically, so it is idempotent and safe to rerun after an interruption.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codestrata.operators import links, merge
from codestrata.plans.tables import DerivedTables
from codestrata.runtime import run_in_parallel, materialize, materialize_all
from codestrata.schemas import COMMIT_KEY, ISSUE_KEY, LINK_KEY, WAREHOUSE_SCHEMAS
from codestrata.sources import commit_feed, issue_pages
from codestrata.sources.exports import Exports
from codestrata.sources.table import Table
from codestrata.sources.warehouse import Warehouse

QUARANTINE_TABLE = "quarantined_feed_lines"


def ingest_commit_feed(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate the feed, write each commit's latest delivery to ``fed_commits``, and quarantine invalid lines."""
    warehouse = Warehouse(spark, warehouse_dir)
    deliveries = materialize(
        commit_feed.parse_deliveries(
            Exports(spark, source_dir).documents("commit_feed")
        )
        .withColumn("n_files", F.expr("coalesce(array_size(modified_files), 0)"))
        .drop("modified_files")
    )
    valid_commits = commit_feed.get_latest_deliveries(deliveries).selectExpr(
        *WAREHOUSE_SCHEMAS["git_commits"], "n_files", "feed_id", "n_deliveries"
    )
    published, _ = run_in_parallel(
        spark,
        lambda: warehouse.publish("fed_commits", valid_commits),
        lambda: warehouse.table(QUARANTINE_TABLE).upsert(
            commit_feed.get_invalid_deliveries(deliveries), ["feed_id"]
        ),
    )
    return published


def refresh_commits(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's commits into ``git_commits``; ``status`` marks each row as inserted, updated or kept."""
    tables = DerivedTables(spark, source_dir)
    feed_commits = _read_latest_feed_commits(tables.exports).selectExpr(
        *WAREHOUSE_SCHEMAS["git_commits"]
    )
    return _upsert(
        tables,
        Warehouse(spark, warehouse_dir),
        "git_commits",
        feed_commits,
        tables.commit_rows.select(*COMMIT_KEY),
    )


def refresh_issues(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert each issue's latest state from the tracker pages into ``jira_issues``; return rows with a ``status``."""
    tables = DerivedTables(spark, source_dir)
    latest_issues = issue_pages.get_latest_states(
        tables.exports.documents("issue_pages")
    )
    return _upsert(
        tables,
        Warehouse(spark, warehouse_dir),
        "jira_issues",
        latest_issues,
        tables.issue_rows.select(*ISSUE_KEY),
    )


def refresh_commit_changes(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replace the file changes of each feed commit in ``git_commits_changes``; ``from_feed`` flags the new rows."""
    tables = DerivedTables(spark, source_dir)
    table, feed_commits = run_in_parallel(
        spark,
        lambda: _get_or_init_table(
            tables, Warehouse(spark, warehouse_dir), "git_commits_changes"
        ),
        lambda: materialize(
            _read_latest_feed_commits(tables.exports).select(
                *COMMIT_KEY, "modified_files"
            )
        ),
    )
    table.replace(
        commit_feed.explode_file_changes(feed_commits), feed_commits.select(*COMMIT_KEY)
    )
    flagged = table.read().join(
        feed_commits.selectExpr(*COMMIT_KEY, "true AS from_feed"), COMMIT_KEY, "left"
    )
    return flagged.fillna({"from_feed": False})


def refresh_links(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update ``git_commit_jira`` for new commits and issues, and return the added, removed and kept links.

    A new commit can reference an existing issue, an existing commit a new issue, and an updated message can drop a
    link. ``status`` is relative to the links derived from the exports, so it is stable across reruns.
    """
    tables = DerivedTables(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)

    def read_or_default(name: str, default: DataFrame) -> DataFrame:
        return warehouse[name] if warehouse.table(name).is_written() else default

    table, feed_commits, page_issue_keys = run_in_parallel(
        spark,
        lambda: _get_or_init_table(tables, warehouse, "git_commit_jira"),
        lambda: materialize(
            _read_latest_feed_commits(tables.exports).select(
                *COMMIT_KEY, "commit_message"
            )
        ),
        lambda: materialize(
            issue_pages.parse_issue_observations(
                tables.exports.documents("issue_pages")
            )
            .select(*ISSUE_KEY)
            .distinct()
        ),
    )
    commits = read_or_default("git_commits", tables.commit_rows)
    issues = read_or_default("jira_issues", tables.issue_rows)
    exported_links, incremental_links = materialize_all(
        tables.git_commit_jira,
        links.compute_incremental_links(commits, issues, feed_commits, page_issue_keys),
    )
    table_diff, export_diff = materialize_all(
        *(
            links.diff_links(baseline, incremental_links, feed_commits)
            for baseline in (table.read(), exported_links)
        )
    )
    table.replace(table_diff.where("status = 'added'"), table_diff.select(*LINK_KEY))
    return (
        exported_links.join(export_diff, LINK_KEY, "left_anti")
        .withColumn("status", F.lit("kept"))
        .unionByName(export_diff)
    )


def _read_latest_feed_commits(exports: Exports) -> DataFrame:
    return commit_feed.get_latest_deliveries(
        commit_feed.parse_deliveries(exports.documents("commit_feed"))
    )


def _get_or_init_table(tables: DerivedTables, warehouse: Warehouse, name: str) -> Table:
    table = warehouse.table(name)
    if not table.is_written():
        table.overwrite(getattr(tables, name))
    return table


def _upsert(
    tables: DerivedTables,
    warehouse: Warehouse,
    name: str,
    updates: DataFrame,
    exported_keys: DataFrame,
) -> DataFrame:
    key_columns = exported_keys.columns
    table, updates = run_in_parallel(
        warehouse.spark,
        lambda: _get_or_init_table(tables, warehouse, name),
        partial(materialize, updates),
    )
    table.upsert(updates, key_columns)
    status = merge.compare_keys(
        exported_keys,
        updates,
        key_columns,
        only_old="kept",
        both="updated",
        only_new="inserted",
    )
    return (
        table.read()
        .join(status.where("status <> 'kept'"), key_columns, "left")
        .fillna({"status": "kept"})
    )
