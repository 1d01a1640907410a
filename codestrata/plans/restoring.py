"""Stage extracts, find the latest ones, and restore tables from them.

Extracts are read from the ``staged_extracts`` export, or from a staging directory if ``staging_dir`` is given.
Only the latest extract per project and kind is loaded, even if it is empty. Extracts are restored as archived,
without deduplication. An extract larger than ``part_bytes`` is split across multiple tasks.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codestrata.operators.inventory import count_rows
from codestrata.plans.tables import open_tables
from codestrata.runtime import run_in_parallel, materialize, new_scratch_path
from codestrata.schemas import PROJECT_KEY, parse_schema
from codestrata.sources import extracts, splitting
from codestrata.sources.exports import Exports
from codestrata.sources.extracts import (
    EXTRACT_KEY,
    KIND_BY_TABLE,
    EXTRACT_KINDS,
    ExtractKind,
)
from codestrata.sources.staging import BYTES_PER_PART, StagingArea
from codestrata.sources.table import Table
from codestrata.sources.warehouse import LOADED_FOR_COLUMN, Warehouse


def latest_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest staged extract per project and kind, based on file name only."""
    listing = extracts.identify_extracts(Exports(spark, source_dir)["staged_extracts"])
    return extracts.get_latest_extracts(listing).select(
        *EXTRACT_KEY, "file_name", "staged_at"
    )


def stale_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the superseded extracts with their sizes in bytes. Nothing is deleted."""
    listing = extracts.identify_extracts(Exports(spark, source_dir)["staged_extracts"])
    with_size = listing.withColumn(
        "n_bytes", F.expr("bigint(coalesce(octet_length(content), 0))")
    )
    return extracts.get_superseded_extracts(with_size).select(
        "file_name", *EXTRACT_KEY, "staged_at", "superseded_by", "n_bytes"
    )


def stage_extracts(
    spark: SparkSession,
    source_dir: str,
    staging_dir: str | None = None,
    stamp: str = "2024-06-01_12-00-00",
) -> DataFrame:
    """Stage each project's file changes as a CSV extract, then read the files back and return totals per extract.

    ``stamp`` is the timestamp that determines which extracts are latest; use a unique value for each run.
    """
    kind = KIND_BY_TABLE["git_commits_changes"]
    staging = StagingArea(spark, staging_dir or new_scratch_path(spark, "staging"))
    staging.write(kind, open_tables(spark, source_dir).git_commits_changes, stamp)
    staged_rows = extracts.to_table_rows(
        extracts.split(staging.read_newest([kind], stamp=stamp)), kind
    )
    return staged_rows.groupBy(
        F.col(LOADED_FOR_COLUMN).alias("project_name"),
        extracts.file_name(LOADED_FOR_COLUMN, kind, stamp).alias("extract_name"),
    ).agg(
        F.expr("count(*) AS n_records"),
        F.expr("sum(lines_added) AS lines_added"),
        F.expr("sum(lines_removed) AS lines_removed"),
        F.expr("coalesce(sum(length(diff)), 0) AS diff_chars"),
    )


def restore_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    staging_dir: str | None = None,
    part_bytes: int = BYTES_PER_PART,
) -> DataFrame:
    """Load all eight extract-backed tables, and report the rows loaded and records rejected per extract."""
    warehouse = Warehouse(spark, warehouse_dir)
    latest = _read_latest_extracts(
        spark, source_dir, staging_dir, part_bytes, EXTRACT_KINDS
    )
    load_extracts(warehouse, latest, EXTRACT_KINDS)
    return build_load_report(warehouse, latest)


def restore_commits(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    staging_dir: str | None = None,
    part_bytes: int = BYTES_PER_PART,
) -> DataFrame:
    """Load ``git_commits`` from the latest commit extracts, converting local times back to absolute timestamps."""
    return _restore_table(
        spark, source_dir, warehouse_dir, staging_dir, part_bytes, "git_commits"
    )


def restore_commit_changes(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    staging_dir: str | None = None,
    part_bytes: int = BYTES_PER_PART,
) -> DataFrame:
    """Load ``git_commits_changes`` from the latest change extracts, which do not record the ``file_no`` position."""
    return _restore_table(
        spark, source_dir, warehouse_dir, staging_dir, part_bytes, "git_commits_changes"
    ).drop("file_no")


def restore_issues(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    staging_dir: str | None = None,
    part_bytes: int = BYTES_PER_PART,
) -> DataFrame:
    """Load ``jira_issues`` from the latest issue extracts, deriving the project from the file name."""
    return _restore_table(
        spark, source_dir, warehouse_dir, staging_dir, part_bytes, "jira_issues"
    )


def load_extracts(
    warehouse: Warehouse, chosen: DataFrame, kinds: Sequence[ExtractKind]
) -> DataFrame:
    """Replace each project's table rows and rejected records with those from its identified extracts in ``chosen``.

    The extracts are read once. Returns their record counts, as computed by :func:`extracts.count_records`.
    """
    records = materialize(extracts.split(chosen.sortWithinPartitions("kind")))
    counts = extracts.count_records(records)
    # Materialise the counts only if needed: each existing table reads them for the projects to replace; new ones don't.
    if any(warehouse.history(kind.table).is_written() for kind in kinds):
        counts = materialize(counts)
    extract_keys = counts.select(*EXTRACT_KEY)

    def load_table(kind: ExtractKind) -> None:
        rows = extracts.to_table_rows(records, kind)
        warehouse.history(kind.table).replace_projects(
            rows, extract_keys.where(f"kind = '{kind.name}'")
        )

    run_in_parallel(
        warehouse.spark,
        lambda: _get_rejects_table(warehouse).replace(
            extracts.rejected(records), extract_keys
        ),
        *(partial(load_table, kind) for kind in kinds),
    )
    return counts


def build_load_report(warehouse: Warehouse, loaded_extracts: DataFrame) -> DataFrame:
    """Return, for each loaded extract, its project's row count in the target table and its rejected record count."""
    loaded_counts = count_rows(
        {kind.table: warehouse[kind.table] for kind in EXTRACT_KINDS}, "n_loaded"
    )
    rejected_counts = (
        _get_rejects_table(warehouse)
        .read()
        .groupBy("file_name")
        .agg(F.expr("count(*) AS n_rejected"))
    )
    return (
        loaded_extracts.select(
            *PROJECT_KEY,
            extracts.table_name_for_kind("kind").alias("table_name"),
            "file_name",
        )
        .distinct()
        .join(loaded_counts, [*PROJECT_KEY, "table_name"], "left")
        .join(rejected_counts, "file_name", "left")
        .select(*PROJECT_KEY, "table_name", "file_name", "n_loaded", "n_rejected")
        .fillna(0)
    )


def _get_rejects_table(warehouse: Warehouse) -> Table:
    schema = parse_schema(
        "project_name string, kind string, file_name string, record string"
    )
    return warehouse.table("rejected_extract_records", schema)


def _read_latest_extracts(
    spark: SparkSession,
    source_dir: str,
    staging_dir: str | None,
    part_bytes: int,
    kinds: Sequence[ExtractKind],
) -> DataFrame:
    if staging_dir:
        return StagingArea(spark, staging_dir, part_bytes).read_newest(kinds)
    staged = Exports(spark, source_dir)["staged_extracts"]
    listing = extracts.identify_extracts(staged.select("file_name")).where(
        F.col("kind").isin([kind.name for kind in kinds])
    )
    latest = staged.join(
        materialize(extracts.get_latest_extracts(listing).select("file_name")),
        "file_name",
        "left_semi",
    )
    return extracts.identify_extracts(
        splitting.split_values_into_chunks(latest, part_bytes)
    )


def _restore_table(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    staging_dir: str | None,
    part_bytes: int,
    table: str,
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_dir)
    kinds = [KIND_BY_TABLE[table]]
    load_extracts(
        warehouse,
        _read_latest_extracts(spark, source_dir, staging_dir, part_bytes, kinds),
        kinds,
    )
    return warehouse[table]
