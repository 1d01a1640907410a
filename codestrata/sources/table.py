"""Merge-on-read Parquet tables with atomic, incremental updates.

Overwriting Parquet in place loses data if the job fails midway, and it rewrites far more than has changed.
Instead, each write appends a numbered batch and then commits it by creating an empty marker file::

    rows/table_batch=2/       the rows added by batch 2
    scope/table_batch=2/      the keys whose earlier rows it replaces
    _committed/2.project_name.commit_hash

A read is one scan, plus an anti-join if there are updates. Concurrent writers are not supported.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from codestrata import files
from codestrata.frames import empty, quoted
from codestrata.schemas import Schema, to_ddl

# Compaction threshold. Bounds the batch count of continuously updated tables, such as streaming sinks.
MAX_LIVE_BATCHES = 32
_BATCH_COLUMN = "table_batch"


class _Batch(NamedTuple):
    number: int
    key: tuple[str, ...]
    """The columns of its scope; none if the batch replaces the whole table."""


class Table:
    """A table at ``path``. With a ``schema``, it stores only those columns and reads as empty until first written."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema | None = None):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._stored_as: StructType | str | None = schema and to_ddl(schema)

    def is_written(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._live_batches())

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes."""
        return self._current_rows()

    def overwrite(self, df: DataFrame) -> None:
        """Replace the entire table with ``df``."""
        self._commit(_Batch(self._write_rows(df), ()))

    def replace(self, df: DataFrame, scope: DataFrame) -> None:
        """Delete the existing rows that match ``scope`` on all of its columns, and insert ``df``."""
        self._commit_replacing(self._write_rows(df), scope)

    def upsert(self, df: DataFrame, key: Sequence[str]) -> None:
        """Insert ``df``, replacing existing rows that have the same ``key``."""
        batch_number = self._write_rows(df)
        self._commit_replacing(batch_number, self._rows_of(batch_number).select(*key))

    def compact(self) -> None:
        """Rewrite the table as a single batch, so reads no longer have to merge past updates."""
        if len(self._live_batches()) > 1:
            self.overwrite(self._current_rows())

    def unused_folders(self) -> list[str]:
        """List the directories of superseded and uncommitted batches without deleting them."""
        live_dirs = {
            f"{_BATCH_COLUMN}={batch.number}" for batch in self._live_batches()
        }
        return [
            f"{self.path}/{part}/{name}"
            for part in ("rows", "scope")
            for name in sorted(files.children(self.spark, f"{self.path}/{part}"))
            if name not in live_dirs
        ]

    def _live_batches(self) -> list[_Batch]:
        """Return the committed batches, starting from the latest full overwrite."""
        markers = (
            name.split(".")
            for name in files.children(self.spark, f"{self.path}/_committed")
        )
        batches = sorted(
            _Batch(int(batch_number), tuple(key)) for batch_number, *key in markers
        )
        last_overwrite = max(
            (batch.number for batch in batches if not batch.key), default=0
        )
        return [batch for batch in batches if batch.number >= last_overwrite]

    def _current_rows(self) -> DataFrame:
        batches = self._live_batches()
        if not batches:
            if self.schema is None:
                raise FileNotFoundError(f"no table has been written at {self.path}")
            return empty(self.spark, self.schema)
        if len(batches) == 1:
            return self._rows_of(batches[0].number)
        df = self._scan("rows", [batch.number for batch in batches], self._stored_as)
        for key in sorted({batch.key for batch in batches[1:]}):
            batch_numbers = [batch.number for batch in batches if batch.key == key]
            scope = self._scan("scope", batch_numbers, df.select(*key).schema)
            key_conditions = [df[column].eqNullSafe(scope[column]) for column in key]
            df = df.join(
                scope,
                [*key_conditions, df[_BATCH_COLUMN] < scope[_BATCH_COLUMN]],
                "left_anti",
            )
        return df.drop(_BATCH_COLUMN)

    def _rows_of(self, batch_number: int) -> DataFrame:
        return self.spark.read.load(
            self._folder("rows", batch_number), "parquet", self._stored_as
        )

    def _scan(
        self, part: str, batch_numbers: list[int], schema: StructType | str | None
    ) -> DataFrame:
        """Read several batches as one DataFrame, with the batch number as a partition column."""
        batch_paths = [
            self._folder(part, batch_number) for batch_number in batch_numbers
        ]
        return self.spark.read.load(
            batch_paths, "parquet", schema, basePath=f"{self.path}/{part}"
        )

    def _folder(self, part: str, batch_number: int) -> str:
        return f"{self.path}/{part}/{_BATCH_COLUMN}={batch_number}"

    def _write_rows(self, df: DataFrame) -> int:
        if self.schema:
            df = df.selectExpr(*map(quoted, self.schema))
        else:
            self._stored_as = df.schema
        batch_number = files.next_sequence_number(
            self.spark, f"{self.path}/rows", f"{_BATCH_COLUMN}="
        )
        self._write_files(df, batch_number)
        return batch_number

    def _write_files(self, df: DataFrame, batch_number: int) -> None:
        df.write.parquet(self._folder("rows", batch_number))

    def _commit_replacing(self, batch_number: int, scope: DataFrame) -> None:
        key = tuple(scope.columns) if self.is_written() else ()
        if key:
            scope.write.parquet(self._folder("scope", batch_number))
        self._commit(_Batch(batch_number, key))
        if key and len(self._live_batches()) > MAX_LIVE_BATCHES:
            self.compact()

    def _commit(self, batch: _Batch) -> None:
        files.create_marker(
            self.spark,
            f"{self.path}/_committed/{'.'.join([str(batch.number), *batch.key])}",
        )
