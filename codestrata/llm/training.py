"""Labelled examples, bounded per-class sampling and model persistence for classifier training."""

import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codestrata.llm.tasks import readable
from codestrata.runtime import materialize, materialize_with_metrics

Model = dict[str, np.ndarray]

MAX_BROADCAST_LABELS = 1_000_000


@dataclass(frozen=True)
class SampleBound:
    """The maximum number of texts and total text bytes to sample from each of the two classes."""

    texts: int
    text_bytes: int


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set used for evaluation. Null ids are never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def get_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str
) -> DataFrame:
    """Return the ``text`` and ``label`` of documents labelled 0 or 1 in the ``label_col`` column of ``labels``.

    Other label values and null ids are ignored. Conflicting labels for an id resolve to 1. Null texts become empty.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).where("label IN (0, 1)")
    doc_labels, n_labels = materialize_with_metrics(
        valid_labels.groupBy("doc_id").agg(F.max("label").alias("label")), "count(*)"
    )
    if n_labels <= MAX_BROADCAST_LABELS:
        doc_labels = F.broadcast(doc_labels)
    return (
        docs.select("doc_id", "text")
        .join(doc_labels, "doc_id")
        .select(readable("text").alias("text"), "label")
    )


def sample_per_class(examples: DataFrame, limit: SampleBound) -> DataFrame:
    """Sample the distinct, untruncated texts with the lowest hashes from each class, up to ``limit``.

    Texts larger than a quarter of the byte limit are skipped. The sample is deterministic and independent of how
    the input is partitioned.
    """
    ranked = examples.withColumns(
        {"rank": F.xxhash64("text"), "size": F.octet_length("text")}
    )
    ranked = ranked.where(F.col("size") <= limit.text_bytes // 4)
    sizes = materialize(ranked.select("label", "rank", "size").distinct())
    in_sample = F.lit(False)
    for label in (0, 1):
        in_class = F.col("label") == label
        candidates = sizes.where(in_class).orderBy("rank").limit(limit.texts).collect()
        cumulative_bytes = accumulate(row["size"] for row in candidates)
        sampled_ranks = [
            row["rank"]
            for row, total in zip(candidates, cumulative_bytes)
            if total <= limit.text_bytes
        ]
        if sampled_ranks:
            in_sample |= in_class & (F.col("rank") <= sampled_ranks[-1])
    return ranked.where(in_sample).select("text", "label").distinct()


def fit_on_sample(
    examples: DataFrame,
    limit: SampleBound,
    fit: Callable[[pa.Array, np.ndarray], Model],
) -> Model:
    """Run ``fit(texts, labels)`` in a single task on the output of :func:`sample_per_class`, in deterministic order."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            table = pa.Table.from_batches(batch_list)
            model = fit(table["text"].combine_chunks(), table["label"].to_numpy())
            yield pa.record_batch({"model": [_serialize_model(model)]})

    sample = (
        sample_per_class(examples, limit)
        .repartition(1)
        .sortWithinPartitions(F.xxhash64("text"), "label")
    )
    model_rows = sample.mapInArrow(fit_partition, "model binary").collect()
    return (
        _deserialize_model(model_rows[0]["model"])
        if model_rows
        else fit(pa.array([], pa.string()), np.zeros(0, np.int32))
    )


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a fitted classifier to a new Parquet directory."""
    spark.createDataFrame(pa.table({"model": [_serialize_model(model)]})).write.parquet(
        path
    )


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a classifier written by :func:`save_model`."""
    return _deserialize_model(
        spark.read.schema("model binary").parquet(path).first()["model"]
    )


def _serialize_model(model: Model) -> bytes:
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **model)
    return buffer.getvalue()


def _deserialize_model(data: bytes) -> Model:
    return dict(np.load(io.BytesIO(data)))
