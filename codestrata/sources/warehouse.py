"""The warehouse: ten typed project history tables, plus the result and rejected-record tables written by jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codestrata import files
from codestrata.runtime import new_scratch_path
from codestrata.schemas import COMMIT_KEY, WAREHOUSE_SCHEMAS, Schema
from codestrata.sources import buckets
from codestrata.sources.table import Table

LOADED_FOR_COLUMN = "loaded_for"
COMMIT_TABLES = (
    "git_commits",
    "git_commits_changes",
    "git_commit_release",
    "git_commit_jira",
    "refactoring_miner",
)


class HistoryTable(Table):
    """A history table, loaded per project.

    A hidden ``loaded_for`` column records which project's load wrote each row. It equals ``project_name`` unless
    the extract's records name a different project or none. Reloading a project therefore replaces exactly the rows
    from its previous load. Files are sorted by project, so a project filter can skip the row groups and pages of
    other projects.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        super().__init__(spark, path, schema | {LOADED_FOR_COLUMN: "string"})

    def read(self) -> DataFrame:
        return super().read().drop(LOADED_FOR_COLUMN)

    def replace_projects(self, df: DataFrame, projects_df: DataFrame) -> None:
        """Replace the rows of the given projects with ``df``, clearing those with no new rows. Others are unchanged."""
        scope = projects_df.selectExpr(f"project_name AS {LOADED_FOR_COLUMN}")
        if self._holds_others_than(scope):
            self.replace(df, scope)
        else:
            self.overwrite(df)

    def _holds_others_than(self, scope: DataFrame) -> bool:
        """Return whether any existing row is outside ``scope``. If none is, readers can skip the old batches."""
        if not self.is_written():
            return False
        return (
            not self._current_rows()
            .select(LOADED_FOR_COLUMN)
            .distinct()
            .join(scope, LOADED_FOR_COLUMN, "left_anti")
            .isEmpty()
        )

    def _write_rows(self, df: DataFrame) -> int:
        if LOADED_FOR_COLUMN not in df.columns:
            df = df.withColumn(LOADED_FOR_COLUMN, F.col("project_name"))
        return super()._write_rows(df)

    def _write_files(self, df: DataFrame, batch_number: int) -> None:
        super()._write_files(df.sortWithinPartitions("project_name"), batch_number)


class CommitTable(HistoryTable):
    """A history table of commit-level rows that can be bucketed by project and commit.

    Tables with the same bucket count join on the commit key without a shuffle. Bucketing is preserved across full
    reloads. After a partial update, the table is read as unbucketed until it is compacted.
    """

    _wanted_buckets: int | None = None

    @property
    def n_buckets(self) -> int | None:
        """The bucket count currently used for reads, or None if the table is read as unbucketed."""
        batches = self._live_batches()
        return (
            self._bucketed_batches().get(batches[0].number)
            if len(batches) == 1
            else None
        )

    def bucket(self, n_buckets: int) -> None:
        """Rewrite the table into ``n_buckets`` buckets. Later writes use the same bucket count."""
        if n_buckets < 1:
            raise ValueError(f"a table needs at least one bucket, got {n_buckets}")
        if self.n_buckets != n_buckets:
            self._wanted_buckets = n_buckets
            self.overwrite(self._current_rows())

    def _bucketed_batches(self) -> dict[int, int]:
        markers = (
            name.split(".")
            for name in files.children(self.spark, f"{self.path}/_buckets")
        )
        return {
            int(batch_number): int(n_buckets) for batch_number, n_buckets in markers
        }

    def _rows_of(self, batch_number: int) -> DataFrame:
        if n_buckets := self._bucketed_batches().get(batch_number):
            return buckets.read(
                self.spark,
                self._folder("rows", batch_number),
                self.schema,
                COMMIT_KEY,
                n_buckets,
            )
        return super()._rows_of(batch_number)

    def _write_files(self, df: DataFrame, batch_number: int) -> None:
        bucket_counts = self._bucketed_batches()
        if n_buckets := self._wanted_buckets or bucket_counts.get(
            max(bucket_counts, default=None)
        ):
            buckets.write(df, self._folder("rows", batch_number), COMMIT_KEY, n_buckets)
            files.create_marker(
                self.spark, f"{self.path}/_buckets/{batch_number}.{n_buckets}"
            )
        else:
            super()._write_files(df, batch_number)


class Warehouse:
    """A directory of tables. Without a ``path``, it is temporary and lasts for the lifetime of the application."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/") if path else new_scratch_path(spark, "warehouse")

    @property
    def staging_path(self) -> str:
        """The default staging directory for extracts."""
        return f"{self.path}/staging"

    @property
    def model_path(self) -> str:
        """The default directory for effort classifier models."""
        return f"{self.path}/models/effort_classifier"

    def exists(self) -> bool:
        """Return whether the warehouse has been created, either explicitly or by loading a history table."""
        return files.contains_any(self.spark, self.path, WAREHOUSE_SCHEMAS)

    def create(self) -> None:
        """Create the empty history tables. Raises ``FileExistsError`` if the warehouse already exists."""
        if self.exists():
            raise FileExistsError(f"a warehouse already exists at {self.path}")
        for name in WAREHOUSE_SCHEMAS:
            files.create_folder(self.spark, f"{self.path}/{name}")

    def table_names(self) -> list[str]:
        """List all readable tables, including result and rejected-record tables."""
        written_tables = {
            name
            for name in files.children(self.spark, self.path)
            if self.table(name).is_written()
        }
        return sorted(written_tables.union(WAREHOUSE_SCHEMAS if self.exists() else ()))

    def history(self, name: str) -> HistoryTable:
        """Return a history table by name."""
        table_cls = CommitTable if name in COMMIT_TABLES else HistoryTable
        return table_cls(self.spark, f"{self.path}/{name}", WAREHOUSE_SCHEMAS[name])

    def table(self, name: str, schema: Schema | None = None) -> Table:
        """Return any table by name. History tables ignore ``schema`` and use their predefined one."""
        return (
            self.history(name)
            if name in WAREHOUSE_SCHEMAS
            else Table(self.spark, f"{self.path}/{name}", schema)
        )

    def __getitem__(self, name: str) -> DataFrame:
        """Read the current rows of a table."""
        return self.table(name).read()

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the stored rows."""
        table = self.table(name)
        table.overwrite(df)
        return table.read()

    def register_views(self) -> None:
        """Register a snapshot of each table as a temporary view of the same name, for use in ``spark.sql``."""
        for name in self.table_names():
            self[name].createOrReplaceTempView(name)
