"""A size-bounded Bloom filter that prefilters wide rows when only a few of them need to be shuffled."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codestrata.frames import lookup_join
from codestrata.runtime import get_broadcast_threshold, materialize_with_metrics

MAX_WORDS = 2**21
_KEYS_PER_WORD = 4
_KEY_OVERHEAD_BYTES = 64


def build_bloom_filter_condition(
    keys_df: DataFrame,
    columns: Sequence[str],
    n_keys: int | None = None,
    max_words: int = MAX_WORDS,
) -> Column:
    """Build a predicate on ``columns`` that matches every row of ``keys_df``, with about 1% false positives.

    ``keys_df`` should be materialized, and is counted unless ``n_keys`` is given. The filter is capped at
    ``max_words`` 64-bit words (16 MB by default), and the false positive rate rises once the keys exceed that
    capacity. Always follow it with an exact join.
    """
    n_keys = keys_df.count() if n_keys is None else n_keys
    if not n_keys:
        return F.lit(False)
    n_words = min(n_keys // _KEYS_PER_WORD + 1, max_words)
    hash_sql = f"xxhash64({', '.join(columns)})"
    word_index = F.expr(f"int(pmod(shiftright({hash_sql}, 24), {n_words}))")
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (0, 6, 12, 18)
        )
    )
    zeros_df = keys_df.sparkSession.range(n_words, numPartitions=1).selectExpr(
        "int(id) AS word", "0L AS bits"
    )
    words_df = (
        zeros_df.union(keys_df.select(word_index, bit_mask))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    bit_array = words_df.selectExpr(
        "sort_array(collect_list(struct(word, bits))).bits"
    ).scalar()
    return F.get(bit_array, word_index).bitwiseAND(bit_mask) == bit_mask


def drop_sparse_duplicates(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate wide rows like ``dropDuplicates``, detecting duplicates from the key columns alone.

    If the input is read from Parquet files and the duplicate keys fit the session's broadcast threshold, a single scan
    keeps the row with the smallest stable row id per key. Otherwise a second scan selects candidate duplicates with a
    Bloom filter, and only those are shuffled.
    """
    row_id = _stable_row_id(df)
    key_counts_df = df.groupBy(*key_cols).agg(
        F.count("*").alias("_n"), F.min(F.lit(row_id)).alias("_kept_place")
    )
    size_sql = f"coalesce(sum(octet_length(concat_ws('', {', '.join(key_cols)})) + {_KEY_OVERHEAD_BYTES}), 0)"
    duplicate_keys_df, n_keys, n_bytes = materialize_with_metrics(
        key_counts_df.where("_n > 1").drop("_n"), "count(*)", size_sql
    )
    if (
        row_id is not None
        and n_keys
        and n_bytes <= get_broadcast_threshold(df.sparkSession)
    ):
        joined_df = lookup_join(
            df.withColumn("_place", row_id),
            F.broadcast(duplicate_keys_df),
            key_cols,
            "left",
        )
        return joined_df.where("_kept_place IS NULL OR _kept_place = _place").drop(
            "_place", "_kept_place"
        )
    is_candidate = build_bloom_filter_condition(duplicate_keys_df, key_cols, n_keys)
    return df.where(~is_candidate).unionByName(
        df.where(is_candidate).dropDuplicates(list(key_cols))
    )


def _stable_row_id(df: DataFrame) -> Column | None:
    """Return a hash of each row's file path and row index, stable across task retries; None without that metadata."""
    row_id = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    try:
        df.select(row_id)
    except AnalysisException:
        return None
    return row_id
