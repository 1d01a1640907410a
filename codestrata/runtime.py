"""Sessions, shared scratch space and side-by-side Spark jobs."""

import math
import os
import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark import (
    Broadcast,
    SparkConf,
    SparkContext,
    cloudpickle,
    inheritable_thread_target,
)
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from codestrata import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_JOBS = 12
ROWS_PER_TASK = 2**17
_TARGET_BYTES_PER_CORE = 32 * 2**20

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Text shrinks this much in Parquet; without it, Spark takes large tables for small and broadcasts them.
    "spark.sql.sources.fileCompressionFactor": "6",
    # A row can be a page or report of a megabyte.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # The jobs consist of many short stages, so the fixed cost of building and compiling a plan matters.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}

_settings_lock = threading.RLock()
_scratch_roots: dict[tuple[str, str], str] = {}
_scoped_scratch_root: ContextVar[str | None] = ContextVar(
    "short_lived_root", default=None
)
_scoped_broadcasts: ContextVar[ExitStack | None] = ContextVar(
    "short_lived_values", default=None
)


def build_session(
    app_name: str = "codestrata", settings: dict[str, str] | None = None
) -> SparkSession:
    """A session for the jobs. ``settings`` win over those of ``spark-submit``, and both over the defaults here."""
    chosen = (settings or {}).items()
    # What was given to spark-submit only becomes visible once the JVM is attached.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(chosen))
    conf = SparkConf().setAppName(app_name).setAll(chosen)
    for key, value in _SESSION_DEFAULTS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def local_settings(cores: int | None = None, memory: str = "8g") -> dict[str, str]:
    """Settings for :func:`build_session` that run everything on this machine."""
    cores = cores or os.cpu_count() or 1
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
    }


def is_local(spark: SparkSession) -> bool:
    """Whether the session runs inside one JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_partition_count(spark: SparkSession) -> int:
    """The partitions for a shuffle that adaptive execution cannot size: the session's, or locally its cores."""
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The most bytes that the session lets a join broadcast; negative if it allows none."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


@contextmanager
def session_defaults(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Within the block, fill in the settings that the session leaves open. Concurrent blocks take turns."""
    with _settings_lock:
        missing = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in missing:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in missing:
                spark.conf.unset(key)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path that every executor can reach and that lasts as long as the application."""
    return f"{_scoped_scratch_root.get() or _get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def _get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which only a local session may leave unset."""
    parent = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not parent:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        parent = f"file://{tempfile.gettempdir()}"
    owner = (spark.sparkContext.applicationId, parent)
    if owner not in _scratch_roots:
        _scratch_roots[owner] = files.TemporaryFolder(spark, parent).path
    return _scratch_roots[owner]


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Free what the block materialises or broadcasts as soon as it ends, so that a long job does not pile it up."""
    folder = files.TemporaryFolder(spark, _get_scratch_root(spark))
    with ExitStack() as at_end:
        at_end.callback(folder.remove)
        at_end.callback(
            _scoped_scratch_root.reset, _scoped_scratch_root.set(folder.path)
        )
        at_end.callback(_scoped_broadcasts.reset, _scoped_broadcasts.set(at_end))
        yield


def broadcast_value(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value of fixed size. Within :func:`short_lived_scratch` it lasts until the block ends."""
    shared = spark.sparkContext.broadcast(value)
    if at_end := _scoped_broadcasts.get():
        at_end.callback(shared.destroy)
    return shared


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into shared scratch space and return a scan of the result.

    This cuts the lineage in a way that survives the loss of executors, and it gives later joins true sizes
    to plan with.
    """
    return _stored(rows, new_scratch_path(rows.sparkSession, "stage"))


def materialize_with_metrics(
    rows: DataFrame, *totals: str
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """:func:`materialize`, followed by the values of SQL aggregates over the rows, which cost no job of their own."""
    measured = Observation()
    stored = materialize(rows.observe(measured, *map(F.expr, totals)))
    return stored, *measured.get.values()


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def iterate_until_converged(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    unfinished: str = "changed",
) -> DataFrame:
    """Apply ``step`` to its own result until no row of it meets the SQL condition ``unfinished``.

    Every result is materialised, and removed as soon as the next one is written.
    """
    spark, previous = state.sparkSession, None
    while True:
        folder = files.TemporaryFolder(
            spark, _scoped_scratch_root.get() or _get_scratch_root(spark)
        )
        progress = Observation()
        state = _stored(
            step(state).observe(progress, F.expr(f"count_if({unfinished}) AS n")),
            f"{folder.path}/rows",
        )
        if previous:
            previous.remove()
        if not progress.get["n"]:
            return state
        previous = folder


def run_materialized_stages(
    rows: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply each stage to the materialised result of the one before.

    Once a result is written, its input and whatever its stage materialised or broadcast on the way are removed.
    """
    spark, previous = rows.sparkSession, None
    for stage in stages:
        folder = files.TemporaryFolder(
            spark, _scoped_scratch_root.get() or _get_scratch_root(spark)
        )
        with short_lived_scratch(spark):
            rows = _stored(stage(rows), f"{folder.path}/rows")
        if previous:
            previous.remove()
        previous = folder
    return rows


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """:func:`materialize` several independent frames at once."""
    return run_in_parallel(
        frames[0].sparkSession, *(partial(materialize, rows) for rows in frames)
    )


def repartition_if_small(rows: DataFrame, stored_bytes: int) -> DataFrame:
    """Deal out rows of text to all cores, unless their files are large.

    Text costs far more to parse than to read, so a scan too small to give every core an even share is worth a
    shuffle. A large one is left as it is.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores)
        if stored_bytes < cores * _TARGET_BYTES_PER_CORE
        else rows
    )


def partition_count_for_size(
    spark: SparkSession, amount: int | None, per_task: int
) -> int:
    """:func:`task_count`, or as many more as leave each task about ``per_task`` of the ``amount``."""
    return max(get_partition_count(spark), math.ceil((amount or 0) / per_task))


def repartition_by_size(
    rows: DataFrame, key: Sequence[str], size: str = "1", per_task: int | None = None
) -> DataFrame:
    """Materialise ``rows`` and deal them out by ``key``, with about ``per_task`` of their SQL ``size`` to a task.

    More input then means more tasks instead of larger ones, and windows and groups within the key need no further
    shuffle. By default a task gets :data:`ROWS_PER_TASK` rows.
    """
    stored, total = materialize_with_metrics(rows, f"sum({size})")
    return stored.repartition(
        partition_count_for_size(rows.sparkSession, total, per_task or ROWS_PER_TASK),
        *key,
    )


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps at once, so that their Spark jobs share the cluster, and return their results."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        running = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in running]


def make_arrow_udf(
    function: Callable[..., list[list[str | None]]], **constants
) -> Callable[..., Column]:
    """Wrap a plain helper that returns rows of strings as a column function over Arrow batches.

    The helper's module travels with the task, so executors do not need this package installed. That module
    must import nothing but the standard library.
    """
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])

    def apply(*columns: pa.Array) -> pa.Array:
        inputs = ([value.as_py() for value in row] for row in zip(*columns))
        return pa.array(
            [function(*row, **constants) for row in inputs],
            pa.list_(pa.list_(pa.string())),
        )

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, "array<array<string>>")
