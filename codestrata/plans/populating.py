"""Populate the warehouse in two separate actions, driven by a run configuration.

``generate`` runs the expensive transformations and stages the results as extracts. ``load`` fills the tables from the
latest extracts, and is cheap and idempotent.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from codestrata.frames import union_all
from codestrata.operators.inventory import count_rows_per_project
from codestrata.plans.configuration import RunConfig
from codestrata.plans.loading import build_table_rows, get_declared_projects
from codestrata.plans.restoring import load_extracts
from codestrata.plans.tables import DerivedTables
from codestrata.runtime import run_in_parallel, materialize
from codestrata.schemas import PROJECT_KEY
from codestrata.sources.exports import Exports
from codestrata.sources.extracts import (
    KIND_BY_TABLE,
    ExtractKind,
    count_records,
    split,
    table_name_for_kind,
)
from codestrata.sources.staging import StagingArea, resolve_stamp
from codestrata.sources.warehouse import Warehouse


class Populator:
    """Runs the actions of a configuration. The constructor validates the projects but writes no tables or extracts."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        config: RunConfig,
        warehouse_dir: str | None = None,
        staging_dir: str | None = None,
    ):
        self.spark = spark
        self.config = config
        self.projects = get_declared_projects(
            Exports(spark, source_dir), config.projects, config.main_branch
        )
        self.tables = DerivedTables(spark, source_dir, self.projects)
        self.warehouse = Warehouse(spark, warehouse_dir)
        self.staging = StagingArea(spark, staging_dir or self.warehouse.staging_path)

    def generate(self, stamp: str | None = None) -> None:
        """Stage one extract per configured project and table, all with the same timestamp. No table is modified."""
        stamp = resolve_stamp(stamp)

        def stage_kind(kind: ExtractKind) -> None:
            self.staging.write(
                kind,
                materialize(build_table_rows(self.tables, kind.table)),
                stamp,
                self.projects,
            )

        run_in_parallel(
            self.spark, *(partial(stage_kind, kind) for kind in self.config.kinds)
        )

    def load(self) -> DataFrame | None:
        """Replace the configured projects' rows with the rows from their latest extracts.

        Returns the record counts of these extracts, or None if no configured table is extract-backed.
        """
        counts = None
        if self.config.kinds:
            # Read each kind separately so parsed files never mix kinds and each table can skip the others' records.
            latest_extracts = union_all(
                self.staging.read_newest([kind], self.projects)
                for kind in self.config.kinds
            )
            counts = load_extracts(self.warehouse, latest_extracts, self.config.kinds)
        for name in self.config.tables:
            if name not in KIND_BY_TABLE:
                self.warehouse.history(name).replace_projects(
                    getattr(self.tables, name), self.projects
                )
        return counts

    def progress(self, counts: DataFrame | None = None) -> DataFrame:
        """Return the latest extract's record count and the warehouse row count per configured project and table.

        Pass the ``counts`` just returned by :meth:`load` to avoid reading the extracts again.
        """
        if counts is None:
            counts = count_records(
                split(self.staging.read_newest(self.config.kinds, self.projects))
            )
        warehouse_tables = {name: self.warehouse[name] for name in self.config.tables}
        join_key = [*PROJECT_KEY, "table_name"]
        staged_counts = counts.withColumn("table_name", table_name_for_kind("kind"))
        loaded_counts = count_rows_per_project(
            self.projects, warehouse_tables, "n_loaded"
        )
        return loaded_counts.join(staged_counts, join_key, "left").selectExpr(
            *join_key, "coalesce(n_records, 0) AS n_staged", "n_loaded"
        )


def run_config(
    spark: SparkSession,
    source_dir: str,
    config_file: str,
    warehouse_dir: str,
    staging_dir: str | None = None,
    stamp: str | None = None,
) -> DataFrame:
    """Run the action specified in a configuration file and return the staged and loaded row counts."""
    config = RunConfig.from_file(config_file)
    populator = Populator(spark, source_dir, config, warehouse_dir, staging_dir)
    if config.action == "load":
        return populator.progress(populator.load())
    populator.generate(stamp)
    return populator.progress()


def populate_by_config(
    spark: SparkSession,
    source_dir: str,
    config_file: str | None = None,
    warehouse_dir: str | None = None,
    staging_dir: str | None = None,
) -> DataFrame:
    """Run ``generate`` once and ``load`` twice for a configuration, and return the staged and loaded row counts.

    Matching counts show that the extracts are complete and that loading is idempotent. Defaults to the example
    configuration next to this module.
    """
    config = RunConfig.from_file(config_file) if config_file else RunConfig.example()
    populator = Populator(spark, source_dir, config, warehouse_dir, staging_dir)
    populator.generate()
    populator.load()
    counts = populator.load()
    return populator.progress(counts)
