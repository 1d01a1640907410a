"""Execution of streaming queries that write to the warehouse."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from codestrata.runtime import (
    SHUFFLE_PARTITIONS_KEY,
    session_defaults,
    short_lived_scratch,
    get_partition_count,
)
from codestrata.sources.warehouse import Warehouse

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# Without a watermark, state is never evicted, so keep it on disk in RocksDB rather than on the heap.
_ROCKSDB_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a streaming query.

    By default, the query processes all available input, ``files_per_batch`` files at a time, and terminates. With a
    ``poll_interval`` such as ``"1 minute"``, it polls for new files until it is stopped.
    """

    files_per_batch: int | None = None
    poll_interval: str | None = None


def run_stream(
    updates_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame], None],
    trigger_config: Pace,
    output_mode: str = "update",
) -> None:
    """Pass each micro-batch of ``updates_df`` to ``write_batch``, checkpointing offsets and state in the warehouse.

    On restart, Spark replays the unfinished batch with the same rows. ``write_batch`` must therefore be idempotent
    (replace rather than append) to guarantee exactly-once results.
    """
    spark = warehouse.spark

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(spark):
            write_batch(batch_df)

    trigger_kwargs = (
        {"processingTime": trigger_config.poll_interval}
        if trigger_config.poll_interval
        else {"availableNow": True}
    )
    state_store_conf = (
        {} if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) else _ROCKSDB_SETTINGS
    )
    # A streaming query copies the session config at startup, so these settings are only needed until then.
    with session_defaults(
        spark,
        state_store_conf | {SHUFFLE_PARTITIONS_KEY: str(get_partition_count(spark))},
    ):
        query = (
            updates_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{warehouse.path}/_checkpoints/{name}")
            .trigger(**trigger_kwargs)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
