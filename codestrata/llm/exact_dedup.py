"""Exact deduplication by comparing chunk recipes: the ordered identifiers of a text's content-defined chunks.

A digest that occurs only once needs no collision check. Only chunks with a repeated digest are shuffled, at most 4 KB
each, to verify that equal identifiers mean equal bytes. All other chunks shuffle about ten bytes each. Correctness
does not depend on any hash being collision-free.
"""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codestrata.frames import lookup_join
from codestrata.keyfilter import build_bloom_filter_condition
from codestrata.llm.documents import WHITESPACE, document_key, filter_kept_documents
from codestrata.runtime import materialize, materialize_with_metrics

MIN_CHUNK_BYTES = 512
MAX_CHUNK_BYTES = 4096
_ANCHOR_BYTES = 4


def exact_duplicates(docs: DataFrame, digest_bits: int = 64) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are duplicates if they are identical after removing ASCII whitespace; ``text_sha256`` is the digest of that
    normalized text. Null is treated as empty. Each group keeps the text with the most code points, breaking ties by
    smallest id, nulls last. Exactly one row per group is ``kept``, even if rows or ids are duplicated. A very long
    text just has a longer recipe. Other columns are ignored, and empty input produces no rows.

    ``digest_bits`` sets the width of the chunk digests and does not affect the result.
    """
    return _flag_duplicates(docs, digest_bits).selectExpr(
        "document.doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "kept",
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, digest_bits: int = 64) -> DataFrame:
    """Return the rows that :func:`exact_duplicates` flags as ``kept``, with all their columns."""
    return filter_kept_documents(docs, _flag_duplicates(docs, digest_bits))


def compute_chunk_recipes(docs: DataFrame, digest_bits: int = 64) -> DataFrame:
    """Compute each row's ``document``, ``n_chars``, ``text_sha256`` and ``recipe``, plus a unique ``row_no``.

    A digest identifies a chunk only if no different chunk in the corpus has the same digest. A recipe therefore lists
    the ``digests`` in order, followed by ``ambiguous``, the bytes of the rare chunks whose digests collide.
    """

    def hash_chunk(chunk: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(chunk), 64 - digest_bits)

    def find_repeated_digests(df: DataFrame) -> tuple[DataFrame, int]:
        return materialize_with_metrics(
            df.groupBy("digest").count().where("count > 1").drop("count"), "count(*)"
        )

    text = F.coalesce("text", F.lit(""))
    key_cols = ["document", "text_sha256"]
    normalized_text = F.regexp_replace(
        F.replace(text, F.lit(" ")), f"[{WHITESPACE}]+", ""
    )
    chunked_df = docs.select(
        document_key(), F.length(text).alias("n_chars"), normalized_text.alias("text")
    )
    chunked_df = chunked_df.withColumns(
        {
            "text_sha256": F.sha2("text", 256),
            "chunks": _split_into_latin1_chunks(F.col("text")),
        }
    )
    digests_df = chunked_df.withColumn(
        "digests", F.transform("chunks", hash_chunk)
    ).select(*key_cols, "n_chars", "digests")
    recipes_df = materialize(
        digests_df.withColumn("row_no", F.monotonically_increasing_id())
    )

    chunks_df = chunked_df.select(
        *key_cols, F.posexplode("chunks").alias("position", "chunk")
    )
    chunks_df = chunks_df.withColumns(
        {"digest": hash_chunk(F.col("chunk")), "chunk": F.encode("chunk", "ISO-8859-1")}
    )
    candidates_df, n_candidates = find_repeated_digests(
        recipes_df.select(F.explode("digests").alias("digest"))
    )
    distinct_chunks_df = (
        chunks_df.where(
            build_bloom_filter_condition(candidates_df, ["digest"], n_candidates)
        )
        .select("digest", "chunk")
        .distinct()
    )
    collisions_df, n_collisions = find_repeated_digests(distinct_chunks_df)
    if n_collisions:
        sorted_chunks = F.expr(
            "sort_array(collect_set(struct(position, chunk))).chunk AS ambiguous"
        )
        recipes_df = lookup_join(
            recipes_df,
            lookup_join(chunks_df, collisions_df, ["digest"])
            .groupBy(*key_cols)
            .agg(sorted_chunks),
            key_cols,
            "left",
        )
    else:
        recipes_df = recipes_df.withColumn(
            "ambiguous", F.lit(None).cast("array<binary>")
        )
    return recipes_df.select(
        *key_cols, "n_chars", "row_no", F.struct("digests", "ambiguous").alias("recipe")
    )


def _flag_duplicates(docs: DataFrame, digest_bits: int) -> DataFrame:
    recipes_df = compute_chunk_recipes(docs, digest_bits)
    canonical_row = F.expr("min(struct(-n_chars, document, row_no)) AS first")
    groups_df = recipes_df.groupBy("recipe").agg(
        F.count("*").alias("group_size"), canonical_row
    )
    flag_cols = {
        "keeper": F.col("first.document"),
        "kept": F.expr("row_no = first.row_no"),
    }
    return lookup_join(recipes_df, groups_df.hint("merge"), ["recipe"]).withColumns(
        flag_cols
    )


def _split_into_latin1_chunks(text: Column) -> Column:
    """Split a text's UTF-8 bytes into content-defined chunks, represented as one Latin-1 character per byte.

    A chunk ends after the first anchor past the minimum chunk size. An anchor is four bytes that each fall in a fixed
    pseudorandom quarter of all byte values. It depends only on those bytes, so a passage gets the same boundaries
    regardless of its offset, in any script.
    """

    def build_byte_class(position: int) -> str:
        byte_values = (
            value
            for value in range(256)
            if hashlib.sha256(bytes([position, value])).digest()[0] < 64
        )
        return "[" + "".join(f"\\x{value:02x}" for value in byte_values) + "]"

    anchor_pattern = "".join(map(build_byte_class, range(_ANCHOR_BYTES)))
    max_scan_bytes = MAX_CHUNK_BYTES - MIN_CHUNK_BYTES - _ANCHOR_BYTES
    chunk_pattern = f"(?s).{{{MIN_CHUNK_BYTES}}}.{{0,{max_scan_bytes}}}?{anchor_pattern}|.{{1,{MAX_CHUNK_BYTES}}}"
    return F.regexp_extract_all(
        F.decode(text.cast("binary"), "ISO-8859-1"), F.lit(chunk_pattern), 0
    )
