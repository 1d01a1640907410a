"""Jobs that run on the source snapshots pending analysis."""

from pyspark.sql import DataFrame, SparkSession

from codestrata.detectors import statements
from codestrata.frames import ProjectFilter, lookup_join
from codestrata.operators import (
    clones,
    declarations,
    dependencies,
    hierarchy,
    lineage,
    snapshots,
)
from codestrata.plans.resuming import process_pending
from codestrata.plans.tables import DerivedTables
from codestrata.schemas import VERSION_KEY
from codestrata.sources import records
from codestrata.sources.exports import Exports
from codestrata.sources.warehouse import Warehouse


def java_packages(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the packages (directories containing Java files) in each snapshot."""
    return snapshots.list_java_packages(Exports(spark, source_dir)["source_files"])


def source_roots(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the Java source roots in each snapshot."""
    return snapshots.source_roots(Exports(spark, source_dir)["source_files"])


def assign_source_roots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each Java file to the deepest source root that contains it."""
    return snapshots.assign_source_roots(Exports(spark, source_dir)["source_files"])


def file_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute lines of code, token count, cyclomatic complexity and method names from each Java file's content."""
    return snapshots.file_metrics(Exports(spark, source_dir).documents("source_files"))


def package_cycles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the groups of Java packages with cyclic imports in each snapshot."""
    return lineage.find_package_cycles(
        Exports(spark, source_dir).documents("source_files")
    )


def version_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the Java files to be analysed in each pending version, with their packages."""
    tables = DerivedTables(spark, source_dir)
    return lookup_join(
        snapshots.list_java_files(tables.exports["source_files"]),
        get_pending_versions(tables),
        VERSION_KEY,
    )


def type_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each snapshot's Java types, including nested types, with their supertypes, methods and public fields."""
    return declarations.types(Exports(spark, source_dir).all_sources()).drop("imports")


def method_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the length, complexity, parameters and empty catch clauses of each Java method, by declaring type."""
    return declarations.methods(Exports(spark, source_dir).all_sources())


def method_changes(
    spark: SparkSession, source_dir: str, projects: ProjectFilter = None
) -> DataFrame:
    """Find the methods each commit adds, removes, or changes in length or complexity, to track code smells over time."""
    return declarations.method_changes(
        Exports(spark, source_dir, projects)["file_revisions"]
    )


def type_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the parents, children, ancestors and depth of each Java type, resolving names within its snapshot."""
    return hierarchy.build_type_hierarchy(
        declarations.types(Exports(spark, source_dir).all_sources())
    )


def type_dependencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the fan-in, fan-out and cycle size of each Java type, resolving names within its snapshot."""
    return dependencies.type_dependencies(Exports(spark, source_dir).all_sources())


def statement_smells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find lines with magic numbers, long identifiers or statements, complex conditions, or a switch with no default."""
    return statements.statement_smells(Exports(spark, source_dir).all_sources())


def code_clones(
    spark: SparkSession, source_dir: str, window_tokens: int = clones.WINDOW_TOKENS
) -> DataFrame:
    """Find the fragments of method code that are duplicated within the same snapshot."""
    return clones.detect_code_clones(
        Exports(spark, source_dir).all_sources(), window_tokens
    )


def walk_versions(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    versions_per_step: int | None = None,
    projects: ProjectFilter = None,
    *,
    waiting: DataFrame | None = None,
) -> DataFrame:
    """Write package metrics for each pending version to ``snapshot_metrics``, resuming an interrupted run.

    A caller that already has the result of :func:`get_pending_versions` for the projects can pass it as ``waiting``.
    """
    tables = DerivedTables(spark, source_dir, projects)
    versions_df = waiting or get_pending_versions(tables)
    sources_df = tables.exports.documents("source_files")

    def compute_metrics(files_df: DataFrame) -> DataFrame:
        return snapshots.compute_package_metrics(snapshots.file_metrics(files_df))

    warehouse = Warehouse(spark, warehouse_dir)
    return process_pending(
        warehouse,
        "snapshot_metrics",
        versions_df,
        sources_df,
        compute_metrics,
        versions_per_step,
    )


def get_pending_versions(tables: DerivedTables) -> DataFrame:
    """Return the tagged versions of declared projects that have a snapshot and are not on the project's omit list."""
    declarations_df = records.get_latest_declarations(
        tables.exports["project_declarations"]
    )
    exported_versions_df = (
        tables.exports["source_files"].select(*VERSION_KEY).distinct()
    )
    return snapshots.select_versions_to_analyse(
        tables.project_versions, declarations_df
    ).join(exported_versions_df, VERSION_KEY)
