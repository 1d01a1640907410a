"""Read and write Parquet directories that are bucketed and sorted by a key, so that joins on it avoid a shuffle.

Spark only supports bucketing through its catalog, so each read or write registers a temporary table. The table is
external, so dropping it leaves the files in place, and no persistent metastore is required.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from codestrata import files
from codestrata.schemas import Schema, to_ddl


def write(df: DataFrame, path: str, bucket_cols: Sequence[str], n_buckets: int) -> None:
    """Write ``df`` to a new directory, with one sorted file per non-empty bucket."""
    writer = (
        df.repartition(n_buckets, *bucket_cols)
        .write.bucketBy(n_buckets, *bucket_cols)
        .sortBy(*bucket_cols)
    )
    with _temporary_catalog_table(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=files.qualify_path(df.sparkSession, path)
        )


def read(
    spark: SparkSession,
    path: str,
    schema: Schema,
    bucket_cols: Sequence[str],
    n_buckets: int,
) -> DataFrame:
    """Read the output of :func:`write`, exposing its bucketing to the query planner."""
    columns_sql = ", ".join(bucket_cols)
    location = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_catalog_table(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({to_ddl(schema)}) USING parquet
            CLUSTERED BY ({columns_sql}) SORTED BY ({columns_sql}) INTO {n_buckets:d} BUCKETS LOCATION '{location}'"""
        )
        return spark.table(table_name)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"codestrata_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
