"""Compare old and new rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_keys(
    old_df: DataFrame,
    new_df: DataFrame,
    key_cols: Sequence[str],
    *,
    only_old: str,
    both: str,
    only_new: str
) -> DataFrame:
    """Return each distinct key with a ``status`` of ``only_old``, ``both`` or ``only_new``, based on where it occurs."""
    all_keys = old_df.selectExpr(*key_cols, "false AS is_new").unionByName(
        new_df.selectExpr(*key_cols, "true AS is_new")
    )
    status = (
        F.when(F.bool_and("is_new"), only_new)
        .when(F.bool_or("is_new"), both)
        .otherwise(only_old)
    )
    return all_keys.groupBy(*key_cols).agg(status.alias("status"))
