"""Document keys, and helpers for filtering and replicating document rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codestrata.frames import first_row_per_key, quoted
from codestrata.keyfilter import build_bloom_filter_condition
from codestrata.runtime import materialize_with_metrics

WHITESPACE = " \t\n\x0b\x0c\r"
COPIES_PER_BATCH = 1024


def document_key() -> Column:
    """Build the composite key ``document``, which distinguishes documents even when ids are null or duplicated.

    It sorts by ``doc_id``, nulls last, and then by a hash of the text. Rows with the same id and text share a key.
    """
    key_fields = (
        F.col("doc_id").isNull().alias("lacks_id"),
        F.col("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
    return F.struct(*key_fields).alias("document")


def alias_passthrough_columns(df: DataFrame) -> tuple[list[Column], list[Column]]:
    """Return temporary aliases that cannot collide with an operator's columns, and expressions to restore the names.

    Select the aliases before any expression over many columns. Spark's optimizer rewrites an earlier expression for
    every later alias of its inputs, which doubles its work with each column.
    """
    alias_to_name = {f"carried_{index}": name for index, name in enumerate(df.columns)}
    aliased_cols = [
        F.col(quoted(name)).alias(alias) for alias, name in alias_to_name.items()
    ]
    return aliased_cols, [
        F.col(alias).alias(name) for alias, name in alias_to_name.items()
    ]


def filter_kept_documents(docs: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Return one row, with all its columns, for each document flagged as ``kept``.

    ``flags_df`` holds the ``document`` key and ``kept`` flag of every row. Only rows that may be dropped or duplicated
    are shuffled; the rest bypass the shuffle.
    """
    per_document_df = flags_df.groupBy("document").agg(
        F.max("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    affected_df, n_affected = materialize_with_metrics(
        per_document_df.where("n_rows > 1 OR NOT kept"), "count(*)"
    )
    aliased_cols, restored_cols = alias_passthrough_columns(docs)
    metadata = F.to_json(F.struct(*map(quoted, docs.drop("text").columns))).alias(
        "metadata"
    )
    keyed_df = docs.select(*aliased_cols, document_key(), metadata)
    is_candidate = build_bloom_filter_condition(affected_df, ["document"], n_affected)
    retained_df = keyed_df.where(is_candidate).join(
        affected_df.where("NOT kept").hint("shuffle_hash"), "document", "left_anti"
    )
    return (
        keyed_df.where(~is_candidate)
        .unionByName(first_row_per_key(retained_df, ["document"], "metadata"))
        .select(*restored_cols)
    )


def replicate_rows(df: DataFrame, rebalance: bool = False) -> DataFrame:
    """Replicate each row ``copies`` times, numbering the copies from 0 in ``copy_no``.

    Copies are generated in batches, so a large count never builds one huge array. With ``rebalance``, a row's
    batches are distributed across tasks.
    """
    batch_starts = F.expr(f"sequence(0L, copies - 1, {COPIES_PER_BATCH})")
    batches_df = df.where("copies > 0").withColumn("copy_no", F.explode(batch_starts))
    if rebalance:
        batches_df = batches_df.hint("rebalance")
    copy_numbers = F.expr(
        f"sequence(copy_no, least(copy_no + {COPIES_PER_BATCH}, copies) - 1)"
    )
    return batches_df.withColumn("copy_no", F.explode(copy_numbers)).drop("copies")
