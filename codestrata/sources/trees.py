"""Distributed listing and reading of all files in directory trees.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, all of which are common in a
checkout. This module uses Arrow file systems on the executors instead, which support shared disks, HDFS and the
common object stores. A missing directory, or a store that Arrow cannot access, raises an error.

Checkouts are untrusted input. Directory symlinks are never followed, and file symlinks are followed only if they
resolve inside the tree.
"""

import os
import sys
from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codestrata.runtime import get_partition_count

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENTRY_FIELDS = {
    "path": pa.string(),
    "n_bytes": pa.int64(),
    "modified": pa.timestamp("us", "UTC"),
}
_ENTRIES_PER_BATCH = 4096
_FILES_PER_BATCH = 64


def resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute path or Hadoop-style URI to an Arrow file system and a path within it."""
    folder = folder.rstrip("/")
    if folder.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def list_files(folders_df: DataFrame, shared_levels: int = 1) -> DataFrame:
    """Recursively list the files under each ``folder``, with their relative ``path``, ``n_bytes`` and ``modified`` time.

    Entries are repartitioned after each of the first ``shared_levels`` levels, so a large tree is traversed in
    parallel. Tasks emit entries in small batches as they go, so a full listing is never held in a single value.
    """
    entries_df = folders_df.selectExpr(
        "*", "'' AS path", "bigint(NULL) AS n_bytes", "NULL::timestamp_ltz AS modified"
    )
    for level in range(shared_levels + 1):
        partitioned_df = entries_df.repartition(
            get_partition_count(folders_df.sparkSession), "folder", "path"
        )
        entries_df = partitioned_df.mapInArrow(
            partial(_list_entry_batches, level == shared_levels), entries_df.schema
        )
    return entries_df.where("n_bytes IS NOT NULL")


def with_content(files_df: DataFrame) -> DataFrame:
    """Add a ``content`` column with the UTF-8 text of the file at each ``path``, relative to its ``folder``."""
    partitioned_df = files_df.repartition(
        get_partition_count(files_df.sparkSession), "folder", "path"
    )
    return partitioned_df.withColumn(
        "content",
        F.arrow_udf(_read_content_batches, "binary")("folder", "path").cast("string"),
    )


def read_range(
    folder: Column | str, path: Column | str, start: Column | str, stop: Column | str
) -> Column:
    """Read the byte range ``[start, stop)`` of a file."""
    return F.arrow_udf(_read_range_batches, "binary")(folder, path, start, stop)


def _list_entry_batches(
    deep: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for entries in batched(
            _iter_subfolder_entries(batch, deep), _ENTRIES_PER_BATCH
        ):
            row_indices, *columns = zip(*entries)
            passthrough = batch.drop_columns(list(_ENTRY_FIELDS)).take(
                pa.array(row_indices)
            )
            yield pa.record_batch(
                [*passthrough.columns, *map(pa.array, columns, _ENTRY_FIELDS.values())],
                batch.column_names,
            )


def _iter_subfolder_entries(subfolders: pa.RecordBatch, deep: bool) -> Iterator[tuple]:
    """Yield ``(row index, path, size, mtime)`` for each subfolder's entries. Files pass through; directories have no size."""
    for row_index, (folder, path) in enumerate(
        zip(subfolders["folder"].to_pylist(), subfolders["path"].to_pylist())
    ):
        filesystem, root = resolve_filesystem(folder)
        file_info = filesystem.get_file_info(f"{root}/{path}".rstrip("/"))
        entries = (
            [file_info]
            if file_info.is_file
            else _walk(filesystem, root, file_info.path, deep)
        )
        yield from (
            (row_index, entry.path[len(root) + 1 :], entry.size, entry.mtime)
            for entry in entries
        )


def _walk(
    filesystem: fs.FileSystem, root: str, folder: str, deep: bool
) -> Iterator[fs.FileInfo]:
    if not isinstance(filesystem, fs.LocalFileSystem):
        yield from filesystem.get_file_info(fs.FileSelector(folder, recursive=deep))
        return
    root_prefix = os.path.join(os.path.realpath(root), "")
    pending_dirs = [folder]
    while pending_dirs:
        for entry in os.scandir(pending_dirs.pop()):
            if (
                not entry.is_symlink()
                or os.path.isfile(entry)
                and os.path.realpath(entry).startswith(root_prefix)
            ):
                yield filesystem.get_file_info(entry.path)
            if deep and entry.is_dir(follow_symlinks=False):
                pending_dirs.append(entry.path)


def _read_range_batches(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for columns in batches:
        for folder, path, start, stop in zip(
            *(column.to_pylist() for column in columns)
        ):
            filesystem, root = resolve_filesystem(folder)
            with filesystem.open_input_file(f"{root}/{path}") as file:
                yield pa.array([file.read_at(stop - start, start)], pa.binary())


def _read_content_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for folders, paths in batches:
        resolved_folders = {
            folder: resolve_filesystem(folder)
            for folder in folders.unique().to_pylist()
        }
        file_locations = [
            (*resolved_folders[folder], path)
            for folder, path in zip(folders.to_pylist(), paths.to_pylist())
        ]
        for start in range(0, len(file_locations), _FILES_PER_BATCH):
            yield pa.array(
                [
                    _read_file(*location)
                    for location in file_locations[start : start + _FILES_PER_BATCH]
                ],
                pa.binary(),
            )


def _read_file(filesystem: fs.FileSystem, root: str, path: str) -> bytes:
    with filesystem.open_input_file(f"{root}/{path}") as file:
        return file.read()
