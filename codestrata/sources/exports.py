"""Reader for the directory of raw exports, the input to every job."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codestrata import files
from codestrata.frames import ProjectFilter, filter_by_projects, union_all
from codestrata.runtime import repartition_if_small, partition_count_for_size
from codestrata.schemas import EXPORT_SCHEMAS, FILE_KEY, to_ddl

# Source text is roughly ten times larger in memory than on disk.
STORED_BYTES_PER_TASK = 4 * 2**20


@dataclass(frozen=True)
class Exports:
    """Reader for the exports under ``path``, each a Parquet file or directory named ``{export}.parquet``.

    ``projects`` filters every export that has a ``project_name`` column.
    """

    spark: SparkSession
    path: str
    projects: ProjectFilter = None

    def __getitem__(self, name: str) -> DataFrame:
        """Read an export with its declared schema. Project names in ``project_declarations`` are lowercased."""
        df = self.spark.read.schema(to_ddl(EXPORT_SCHEMAS[name])).parquet(
            f"{self.path}/{name}.parquet"
        )
        if name == "project_declarations":
            df = df.withColumn("project_name", F.lower("project_name"))
        return (
            filter_by_projects(df, self.projects)
            if "project_name" in EXPORT_SCHEMAS[name]
            else df
        )

    def documents(self, name: str) -> DataFrame:
        """Read an export for parsing, repartitioning it across all cores if it is small."""
        return repartition_if_small(self[name], self.size_in_bytes(name))

    def all_sources(self) -> DataFrame:
        """Return ``source_files`` merged with ``full_sources``, if that export exists. ``full_sources`` takes precedence."""
        if not files.exists(self.spark, f"{self.path}/full_sources.parquet"):
            return self["source_files"]
        n_partitions = partition_count_for_size(
            self.spark, self.size_in_bytes("source_files"), STORED_BYTES_PER_TASK
        )
        repartitioned_df = self["source_files"].repartition(n_partitions, *FILE_KEY)
        return self["full_sources"].unionByName(
            repartitioned_df.join(
                self["full_sources"].select(*FILE_KEY), FILE_KEY, "left_anti"
            )
        )

    def size_in_bytes(self, name: str) -> int:
        """Return the on-disk size of an export."""
        return files.size_in_bytes(self.spark, f"{self.path}/{name}.parquet")

    def projects_in(self, *names: str) -> DataFrame:
        """Return the distinct projects in the named exports. Loading those exports overwrites these projects."""
        return union_all(self[name].select("project_name") for name in names).distinct()

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an export as a streaming DataFrame that picks up new files as they arrive."""
        reader = self.spark.readStream.schema(to_ddl(EXPORT_SCHEMAS[name]))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source only accepts a single file if its path is a glob pattern.
        return reader.parquet(f"{self.path}/{{{name}.parquet}}")
