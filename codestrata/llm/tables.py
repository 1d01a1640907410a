"""Readers for the corpus tables in a source directory."""

from pyspark.sql import DataFrame, SparkSession

from codestrata import files
from codestrata.llm.training import held_out, get_labelled_examples

_SMALL_TABLE_BYTES_PER_CORE = 4 * 2**20


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``{name}.parquet``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it is too small for the scan to use all cores."""
    docs = read_table(spark, source_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        files.size_in_bytes(spark, f"{source_dir}/documents.parquet")
        < cores * _SMALL_TABLE_BYTES_PER_CORE
    )
    return docs.repartition(cores) if is_small else docs


def read_training_examples(
    spark: SparkSession, source_dir: str, label_column: str
) -> DataFrame:
    """Read the documents labelled by ``label_column`` of the ``labels`` table, excluding the holdout set."""
    labels = read_table(spark, source_dir, "labels").where(~held_out())
    return get_labelled_examples(
        read_table(spark, source_dir, "documents"), labels, label_column
    )
