"""Cross-tokenizer alignment: find the tokens of two vocabularies that cover the same bytes, with document counts.

A corpus produces about one (id pair, document) record per three bytes, far too many to shuffle as rows.
They are aggregated with an external merge sort instead:

1. Each block of documents sorts its records and spills them as one compressed run per radix bucket of the A id.
2. Heap merges with bounded fan-in sum the runs of each bucket, in as many passes as needed. Runs are sorted by A id
   first, so the maximum count for an A id is known as soon as the merge moves past it.
3. The spilled runs are matched against their bucket's totals, and each document's contributions are summed by block.

This spreads the counting of very frequent tokens over many tasks. Memory per task is bounded by the block size, the
fan-in and the vocabulary sizes, regardless of corpus size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from codestrata.llm import pair_runs
from codestrata.llm.tasks import readable, share
from codestrata.llm.token_groups import TextAligner, TokenizerPair
from codestrata.runtime import materialize

_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_RUN_FIELDS = {
    "block": pa.int64(),
    "bucket": pa.int32(),
    "pairs": pa.binary(),
    "postings": pa.binary(),
}
_DOCUMENT_FIELDS = {
    "position": pa.int64(),
    **dict.fromkeys(_COUNT_COLUMNS, pa.int64()),
    "groups": pa.string(),
}


@dataclass(frozen=True)
class SpillConfig:
    """Partitioning settings for the external sort. They do not affect the results.

    A block holds about ``block_bytes`` of text and spills ``2 ** radix_bits`` runs; a merge reads about ``fan_in`` runs.
    """

    block_bytes: int = 2 * 2**20
    radix_bits: int = 5
    fan_in: int = 128

    def __post_init__(self):
        if (
            self.block_bytes < 1
            or self.fan_in < 2
            or not 0 <= self.radix_bits <= pair_runs.MAX_RADIX_BITS
        ):
            raise ValueError(
                f"need a block size, a fan-in of 2 or more, and 0 to {pair_runs.MAX_RADIX_BITS} radix bits"
            )


@dataclass(frozen=True)
class AlignmentResult:
    """The output of :func:`align_tokenizers`."""

    documents: DataFrame
    """One row per input row: ``doc_id``, the token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``n_best``
    (links whose pair is marked best), ``count_sum`` (``n_documents`` summed over the links) and ``groups``."""

    pairs: DataFrame
    """One row per linked ``a_id`` and ``b_id``, with ``n_documents`` (documents that link them) and ``is_best`` (whether
    that is the highest count for the A id, ties included). Use this table to map one vocabulary onto the other."""


def align_tokenizers(
    docs: DataFrame,
    tokenizer_pair: TokenizerPair,
    groups_expr: Column | str = "groups",
    spill: SpillConfig = SpillConfig(),
) -> AlignmentResult:
    """Align the two tokenizations of each full text and count the linked id pairs across all documents.

    Both tokenizers receive the text with a leading space and add no special tokens. ``groups`` lists the ids of each
    group, like ``a1,a2|b1;a3|b2,b3``. It is several times the size of the text, so ``groups_expr`` can supply an
    expression over it to store instead.

    A text that is null, empty, or does not round-trip byte for byte through both tokenizers gets zero counts and empty
    ``groups``. Every row counts as a separate document, even if it is a duplicate or has a null id. A very long text
    forms its own block. Other columns are ignored, and empty input produces no rows.
    """
    spill_df = _build_spill_runs(
        docs.select("doc_id", readable("text").alias("text")), tokenizer_pair, spill
    )
    groups_cols = spill_df.select(groups_expr).columns
    spill_df = materialize(
        spill_df.select(
            *_RUN_FIELDS, "position", "doc_id", *_COUNT_COLUMNS, groups_expr
        )
    )

    n_stripes = max(ceil(spill_df.where("position = 0").count() / spill.fan_in), 1)
    runs_df = spill_df.where("bucket IS NOT NULL").selectExpr(
        *_RUN_FIELDS, f"pmod(xxhash64(block), {n_stripes}) AS stripe"
    )
    totals_df = _merge_pair_counts(runs_df, n_stripes, spill.fan_in)

    stats_df = _compute_document_stats(runs_df, totals_df, n_stripes).hint("merge")
    documents_df = spill_df.where("position IS NOT NULL").join(
        stats_df, ["block", "position"], "left"
    )
    documents_df = documents_df.select(
        "doc_id", *_COUNT_COLUMNS, "n_best", "count_sum", *groups_cols
    )
    return AlignmentResult(
        documents_df.fillna(0, ["n_best", "count_sum"]), _explode_pair_counts(totals_df)
    )


def compute_aligned_spans(docs: DataFrame, tokenizer_pair: TokenizerPair) -> DataFrame:
    """Return one row per :func:`align_tokenizers` group, for transferring labels or logits between tokenizations.

    Each row has ``doc_id``, a zero-based ``group_no``, ``a_ids``, ``b_ids``, and the UTF-8 byte range from ``start``
    to ``stop`` (exclusive). Offsets exclude the added leading space, so the first group can be empty.
    Texts without tokens produce no rows, duplicate texts produce duplicate rows, and very long texts are aligned in
    full. Other columns are ignored, empty input produces no rows, and no shuffle is needed.
    """
    shared_tokenizers = share(docs.sparkSession, tokenizer_pair)
    texts_df = docs.select("doc_id", readable("text").alias("text"))

    def compute_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = TextAligner(shared_tokenizers.value)
        for block in (
            block
            for batch in batches
            for block in _split_into_blocks(batch, SpillConfig.block_bytes)
        ):
            spans = shared_tokenizers.value.spans(
                aligner.align(block["text"].cast(pa.string()))[0]["groups"]
            )
            yield spans.set_column(0, "doc_id", block["doc_id"].take(spans["text"]))

    span_fields = (
        "group_no bigint, start bigint, stop bigint, a_ids array<int>, b_ids array<int>"
    )
    return texts_df.mapInArrow(
        compute_spans, f"doc_id {dict(texts_df.dtypes)['doc_id']}, {span_fields}"
    )


def with_token_bytes(pairs_df: DataFrame, tokenizer_pair: TokenizerPair) -> DataFrame:
    """Add the ``a_token`` and ``b_token`` bytes to :attr:`AlignmentResult.pairs`. They may hold partial characters."""
    shared_tokenizers = share(pairs_df.sparkSession, tokenizer_pair)

    def lookup_tokens(a_ids: pa.Array, b_ids: pa.Array) -> pa.Array:
        return shared_tokenizers.value.tokens(a_ids, b_ids)

    token_bytes = F.arrow_udf(
        lookup_tokens, "struct<a_token: binary, b_token: binary>"
    )("a_id", "b_id")
    return pairs_df.withColumn("tokens", token_bytes).select(
        *pairs_df.columns, "tokens.*"
    )


def _build_spill_runs(
    texts_df: DataFrame, tokenizer_pair: TokenizerPair, spill: SpillConfig
) -> DataFrame:
    """Return one row per document, keyed by ``block`` and ``position``, plus one row per spilled run of each block."""
    shared_tokenizers = share(texts_df.sparkSession, tokenizer_pair)
    fields = _RUN_FIELDS | _DOCUMENT_FIELDS

    def spill_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = TextAligner(shared_tokenizers.value)
        block_ids = count(TaskContext.get().partitionId() << 32)
        for block in (
            block
            for batch in batches
            for block in _split_into_blocks(batch, spill.block_bytes)
        ):
            block_id, schema = next(block_ids), pa.schema(
                fields | {"doc_id": block["doc_id"].type}
            )
            columns, links = aligner.align(block["text"].cast(pa.string()))
            columns |= {
                "block": np.full(len(block), block_id),
                "position": np.arange(len(block)),
            }
            null_columns = {
                name: pa.nulls(len(block), data_type)
                for name, data_type in fields.items()
            }
            yield pa.record_batch(
                null_columns | columns | {"doc_id": block["doc_id"]}, schema
            )
            runs = [
                dict(zip(_RUN_FIELDS, (block_id, *run)))
                for run in pair_runs.spill(links, spill.radix_bits)
            ]
            yield pa.RecordBatch.from_pylist(runs, schema)
            pa.default_memory_pool().release_unused()

    output_schema = from_arrow_schema(pa.schema(fields)).add(
        "doc_id", texts_df.schema["doc_id"].dataType
    )
    return texts_df.mapInArrow(spill_blocks, output_schema)


def _split_into_blocks(
    batch: pa.RecordBatch, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into blocks of about ``block_bytes`` of text.

    Each row counts as at least a minimum size, which caps the rows per block so that positions fit in a posting.
    """
    min_row_bytes = (block_bytes >> (pair_runs.TEXT_BITS - 1)) + 1
    end_offsets = np.cumsum(
        np.maximum(pc.binary_length(batch["text"]).to_numpy(), min_row_bytes),
        dtype=np.int64,
    )
    boundaries = np.flatnonzero(np.diff(end_offsets // block_bytes)) + 1
    return (
        batch[start:stop]
        for start, stop in pairwise([0, *boundaries.tolist(), len(batch)])
    )


def _merge_pair_counts(runs_df: DataFrame, n_stripes: int, fan_in: int) -> DataFrame:
    """Merge the runs into one run of ``pairs`` per ``bucket``, with corpus-wide counts and best-pair flags."""

    def merge_runs(group: pa.Table) -> pa.Table:
        merged_run = pair_runs.build_pair_run(
            pair_runs.merge(run.as_buffer() for run in group["pairs"])
        )
        return group[:1].set_column(2, "pairs", pa.array([merged_run], pa.binary()))

    merged_df = runs_df.select("bucket", "stripe", "pairs")
    while True:
        merged_df = merged_df.groupBy("bucket", "stripe").applyInArrow(
            merge_runs, merged_df.schema
        )
        if n_stripes == 1:
            return materialize(merged_df.drop("stripe"))
        merged_df = merged_df.withColumn("stripe", F.expr(f"stripe div {fan_in:d}"))
        n_stripes = ceil(n_stripes / fan_in)


def _compute_document_stats(
    runs_df: DataFrame, totals_df: DataFrame, n_stripes: int
) -> DataFrame:
    """Compute ``n_best`` and ``count_sum`` for each document, keyed by ``block`` and ``position``."""

    def compute_contributions(runs: pa.Table, totals: pa.Table) -> pa.Table:
        pair_counts = pair_runs.whole(totals["pairs"][0].as_buffer())
        contributions = [
            pair_runs.compute_text_contributions(
                pair_counts, pairs.as_buffer(), postings.as_buffer()
            )
            for pairs, postings in zip(runs["pairs"], runs["postings"])
        ]
        return pa.table(
            {"block": runs["block"], "shares": pa.array(contributions, pa.binary())}
        )

    def sum_contributions(block: pa.Table) -> pa.Table:
        contributions = [
            np.stack(pair_runs.unpack_columns(run.as_buffer()))
            for run in block["shares"]
        ]
        sums = np.zeros(
            (2, max(contribution.shape[1] for contribution in contributions)), np.int64
        )
        for contribution in contributions:
            sums[:, : contribution.shape[1]] += contribution
        key_columns = {
            "block": pa.repeat(block["block"][0], sums.shape[1]),
            "position": np.arange(sums.shape[1]),
        }
        return pa.table(key_columns | {"n_best": sums[0], "count_sum": sums[1]})

    replicated_totals_df = totals_df.withColumn(
        "stripe", F.expr(f"explode(sequence(0L, {n_stripes - 1}))")
    )
    return (
        runs_df.groupBy("bucket", "stripe")
        .cogroup(replicated_totals_df.groupBy("bucket", "stripe"))
        .applyInArrow(compute_contributions, "block bigint, shares binary")
        .groupBy("block")
        .applyInArrow(
            sum_contributions,
            "block bigint, position bigint, n_best bigint, count_sum bigint",
        )
    )


def _explode_pair_counts(totals_df: DataFrame) -> DataFrame:
    def decode_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in (run for batch in batches for run in batch["pairs"]):
            for pairs, *stats in pair_runs.pair_frames(run.as_buffer()):
                yield pa.record_batch(
                    [*pair_runs.sides(pairs), *stats],
                    ["a_id", "b_id", "n_documents", "is_best"],
                )

    return totals_df.mapInArrow(
        decode_runs, "a_id int, b_id int, n_documents bigint, is_best boolean"
    )
