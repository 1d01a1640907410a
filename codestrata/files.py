"""File utilities built on the Hadoop FileSystem API, so they work on any file system that Spark can access."""

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def contains_any(spark: SparkSession, path: str, names: Iterable[str]) -> bool:
    """Return whether a folder directly contains any of ``names``, which must not contain glob characters."""
    fs, pattern = _get_filesystem_and_path(spark, f"{path}/{{{','.join(names)}}}")
    return len(fs.globStatus(pattern) or ()) > 0


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, in the form Spark uses for the files under it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def children(spark: SparkSession, path: str, hidden: bool = False) -> list[str]:
    """List the entry names in a folder, or none if it is missing. Dotfiles are included only if ``hidden`` is set."""
    fs, folder = _get_filesystem_and_path(spark, path)
    if not fs.exists(folder):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(folder))
    return [name for name in names if hidden or not name.startswith(".")]


def list_file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Return the size of each file directly in a folder, including hidden files; empty if the folder is missing."""
    fs, folder = _get_filesystem_and_path(spark, path)
    statuses = fs.listStatus(folder) if fs.exists(folder) else ()
    return {
        status.getPath().getName(): status.getLen()
        for status in statuses
        if status.isFile()
    }


def has_subfolders(spark: SparkSession, path: str) -> bool:
    """Return whether a folder contains any subfolders."""
    fs, folder = _get_filesystem_and_path(spark, path)
    return any(status.isDirectory() for status in fs.listStatus(folder))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total recursive size of a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create_marker(spark: SparkSession, path: str) -> None:
    """Atomically create an empty marker file, failing if it already exists."""
    fs, marker = _get_filesystem_and_path(spark, path)
    fs.create(marker, False).close()


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its missing parents."""
    fs, folder = _get_filesystem_and_path(spark, path)
    fs.mkdirs(folder)


class TemporaryFolder:
    """A temporary folder created under ``parent`` and deleted when Spark exits or on :meth:`remove`.

    It is the only thing that this package ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/codestrata-{uuid.uuid4().hex}"
        self._system, self._folder = _get_filesystem_and_path(spark, self.path)
        self._system.mkdirs(self._folder)
        self._system.deleteOnExit(self._folder)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._system.delete(self._folder, True)
        self._system.cancelDeleteOnExit(self._folder)


def next_sequence_number(spark: SparkSession, path: str, prefix: str) -> int:
    """Return the highest ``N`` among the folder's entries named ``{prefix}N``, plus one."""
    suffixes = [
        name.removeprefix(prefix)
        for name in children(spark, path)
        if name.startswith(prefix)
    ]
    return 1 + max(
        (int(suffix) for suffix in suffixes if suffix.isdecimal()), default=0
    )
