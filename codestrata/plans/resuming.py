"""Resumable, checkpointed batch processing for long-running analyses."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codestrata.frames import lookup_join
from codestrata.operators.running import with_global_prefix_sum
from codestrata.runtime import materialize, short_lived_scratch
from codestrata.sources.warehouse import Warehouse

UNITS_PER_STEP = 5_000


def process_pending(
    warehouse: Warehouse,
    name: str,
    work_units: DataFrame,
    inputs: DataFrame,
    analyse: Callable[[DataFrame], DataFrame],
    batch_size: int | None = None,
) -> DataFrame:
    """Run ``analyse`` on the inputs of pending work units in batches, write to table ``name``, and return that table.

    ``work_units`` holds distinct keys, such as project and version, and the results must include the same columns.
    After a batch's results are written, its keys are checkpointed in ``{name}_finished`` and never reprocessed. An
    interruption between the two writes only reruns that batch, which overwrites its earlier results.

    Work units are processed in key order, so each batch covers a range of the first key column. That range filter is
    pushed down to the scan of ``inputs``, which skips the files and row groups outside it.

    Each batch has a fixed overhead and needs a full scan if the inputs are not stored in key order. So unless
    ``batch_size`` is given, the size starts at :data:`UNITS_PER_STEP` and doubles with each batch. The number of
    batches then grows logarithmically, and an interruption loses at most about as much work as is already saved.
    """
    if batch_size is not None and batch_size < 1:
        raise ValueError(f"a step needs at least one unit, got {batch_size}")
    key_columns = work_units.columns
    results_table = warehouse.table(name)
    checkpoint_table = warehouse.table(f"{name}_finished", dict(work_units.dtypes))
    pending = materialize(
        work_units.join(checkpoint_table.read(), key_columns, "left_anti").withColumn(
            "one", F.lit(1)
        )
    )
    indexed = with_global_prefix_sum(pending, "one", key_columns)
    doubling_expr = f"length(bin(sum_before DIV {UNITS_PER_STEP:d} + 1)) - 1"
    batch_id_expr = (
        doubling_expr if batch_size is None else f"sum_before DIV {batch_size:d}"
    )
    batch_assignments = materialize(
        indexed.selectExpr(*key_columns, f"{batch_id_expr} AS step")
    )
    batch_ranges = (
        batch_assignments.groupBy("step")
        .agg(F.min(key_columns[0]), F.max(key_columns[0]))
        .collect()
    )
    for batch_id, min_key, max_key in sorted(batch_ranges) or (
        [] if results_table.is_written() else [(0, "", "")]
    ):
        batch_keys = batch_assignments.where(F.col("step") == batch_id).drop("step")
        inputs_in_range = inputs.where(F.col(key_columns[0]).between(min_key, max_key))
        with short_lived_scratch(warehouse.spark):
            results_table.replace(
                analyse(
                    lookup_join(inputs_in_range, batch_keys, key_columns, "left_semi")
                ),
                batch_keys,
            )
        checkpoint_table.upsert(batch_keys, key_columns)
    return results_table.read()
