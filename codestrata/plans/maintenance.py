"""Setup and maintenance jobs for the export directory and the warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from codestrata.functions import paths
from codestrata.runtime import run_in_parallel, get_partition_count
from codestrata.schemas import FILE_KEY, VERSION_KEY
from codestrata.sources import folders, trees
from codestrata.sources.exports import Exports
from codestrata.sources.warehouse import COMMIT_TABLES, Warehouse


def import_exports(spark: SparkSession, raw_dir: str, source_dir: str) -> DataFrame:
    """Convert raw logs, pages, reports, checkouts and JSON Lines to Parquet exports. Fails if an export exists."""

    def convert_to_parquet(name: str) -> tuple[str, int]:
        folders.read_raw(spark, raw_dir, name).write.parquet(
            f"{source_dir}/{name}.parquet"
        )
        return name, Exports(spark, source_dir)[name].count()

    row_counts = run_in_parallel(
        spark,
        *(
            partial(convert_to_parquet, name)
            for name in folders.available(spark, raw_dir)
        ),
    )
    return spark.createDataFrame(row_counts, "export string, n_rows bigint")


def import_snapshot_folders(
    spark: SparkSession, manifest: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Import the checkouts listed in a JSON Lines manifest with fields ``project_name``, ``version`` and ``folder``."""
    checkouts = spark.read.json(
        manifest,
        schema="project_name string, version string, folder string",
        mode="FAILFAST",
    )
    return import_checkouts(checkouts, Warehouse(spark, warehouse_dir))


def import_checkouts(checkouts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace each snapshot's rows in ``snapshot_files`` with the files under its ``folder``, even empty or hidden."""
    files = trees.with_content(
        trees.list_files(checkouts.select(*VERSION_KEY, "folder").distinct())
    )
    rows = files.select(
        *FILE_KEY, "content", "n_bytes", paths.is_named_java("path").alias("is_java")
    )
    table = warehouse.table("snapshot_files")
    table.replace(rows, checkouts.select(*VERSION_KEY))
    return table.read()


def create_warehouse(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Create the ten empty tables with their schemas and list them. Fails if the warehouse already exists."""
    Warehouse(spark, warehouse_dir).create()
    return list_tables(spark, warehouse_dir)


def list_tables(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List the warehouse tables with their column names and types."""
    warehouse = Warehouse(spark, warehouse_dir)
    schemas = [
        (name, [" ".join(column) for column in warehouse[name].dtypes])
        for name in warehouse.table_names()
    ]
    return spark.createDataFrame(schemas, "table_name string, columns array<string>")


def query_warehouse(spark: SparkSession, warehouse_dir: str, sql: str) -> DataFrame:
    """Run a Spark SQL query against the warehouse tables."""
    Warehouse(spark, warehouse_dir).register_views()
    return spark.sql(sql)


def colocate_warehouse(
    spark: SparkSession, warehouse_dir: str, n_buckets: int | None = None
) -> DataFrame:
    """Bucket the five commit tables identically so that joins on the commit key avoid a shuffle.

    Each bucket is read by one task; ``n_buckets`` defaults to the number of shuffle partitions. Rows are hashed on both
    project and commit, so a very large project does not cause skew. Later loads preserve the bucketing.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.exists():
        raise FileNotFoundError(f"there is no warehouse at {warehouse_dir}")
    tables = {name: warehouse.history(name) for name in COMMIT_TABLES}
    target_buckets = get_partition_count(spark) if n_buckets is None else n_buckets
    run_in_parallel(
        spark, *(partial(table.bucket, target_buckets) for table in tables.values())
    )
    bucket_counts = [(name, table.n_buckets) for name, table in tables.items()]
    return spark.createDataFrame(bucket_counts, "table_name string, n_buckets int")


def compact_warehouse(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Compact each updated table into a single batch and list the folders that are now safe to delete."""
    warehouse = Warehouse(spark, warehouse_dir)
    tables = {name: warehouse.table(name) for name in warehouse.table_names()}
    run_in_parallel(spark, *(table.compact for table in tables.values()))
    unused_folders = [
        (name, folder)
        for name, table in tables.items()
        for folder in table.unused_folders()
    ]
    return spark.createDataFrame(
        unused_folders, "table_name string, unused_folder string"
    )
