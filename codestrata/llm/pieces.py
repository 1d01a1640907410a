"""SentencePiece encoding and decoding, with very long documents split across tasks.

Encoding is a best-path search through a lattice of pieces. Documents longer than one chunk are split at fixed offsets,
regardless of word boundaries. Each chunk yields a transfer matrix between the states at its two boundaries. A max-plus
scan over these matrices determines the state at every boundary, and each chunk is then backtraced independently.
"""

import os
from itertools import groupby
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codestrata.frames import compute_once, lookup_join
from codestrata.llm.documents import alias_passthrough_columns
from codestrata.llm.max_plus import MATRIX_TYPE, as_cells, decode_best_path
from codestrata.llm.piece_lattice import Lattice
from codestrata.llm.tasks import map_texts, readable, share, iter_slices
from codestrata.runtime import materialize

DEFAULT_MODEL = "piece_bpe_32k.model"
CHUNK_CHARS = 2**15

_ENCODED_SCHEMA = "struct<token_ids: array<int>, round_trip: boolean>"
_CHUNK_TYPE = pa.struct({"text": pa.string(), "begin": pa.int32(), "end": pa.int32()})


class SentencePieceCodec:
    """Encoder and decoder for a local SentencePiece model file, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    Token ids match the SentencePiece library for any ``chunk_chars``, except for tie-breaking. When unigram encodings
    score equally, the one with the longest pieces starting from the end is chosen, as in the library. At a chunk
    boundary, however, the piece that extends furthest past the boundary is chosen.
    """

    def __init__(
        self,
        spark: SparkSession,
        model_path: str | None = None,
        chunk_chars: int = CHUNK_CHARS,
    ):
        self._lattice = Lattice(
            Path(
                model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
            ).read_bytes()
        )
        self._shared = share(spark, self._lattice)
        self._chunk_chars = chunk_chars

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenise every row, including duplicates, replacing ``text`` with ``token_ids`` and ``round_trip``.

        ``round_trip`` indicates whether the ids decode to exactly the original text. Normalisation, unknown characters
        or a literal word-start marker can make it false. Null and empty texts produce no tokens, and no control tokens
        are added. Existing columns with the output names are overwritten. Empty input gives empty output.
        """
        aliased_cols, restored_cols = alias_passthrough_columns(
            docs.drop("text", "token_ids", "round_trip")
        )
        aliased_docs = docs.select(*aliased_cols, readable("text").alias("text"))
        is_long = F.length("text") > self._chunk_chars
        encoded_short = (
            aliased_docs.where(~is_long)
            .withColumn("encoded", self._encode_single_chunks())
            .drop("text")
        )
        long_docs = aliased_docs.where(is_long).withColumn("chain", F.sha2("text", 256))
        encoded_long = lookup_join(
            long_docs.drop("text"), self._encode_chains(long_docs), ["chain"]
        ).drop("chain")
        return self._collapse_unknown(
            encoded_short.union(encoded_long).select(*restored_cols, "encoded.*")
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode a list of ids to text, or to null if the list is null or contains a null or out-of-range id.

        Control tokens are dropped, and byte tokens that are not valid UTF-8 become U+FFFD.
        """
        lattice = self._shared

        def decode(id_lists: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    lattice.value.decode(batch)
                    for batch in iter_slices(id_lists, pc.list_value_length)
                ]
            )

        return F.make_valid_utf8(
            F.arrow_udf(decode, "binary")(token_ids).cast("string")
        )

    def _encode_single_chunks(self) -> Column:
        """Encode texts that fit in one chunk. Both boundary states are known, so no shuffle is needed."""
        lattice = self._shared

        def encode(texts: pa.Array) -> pa.Array:
            ids = lattice.value.encode(lattice.value.normalise(texts))
            round_trip = pc.equal(lattice.value.decode(ids), texts.cast(pa.binary()))
            return pa.StructArray.from_arrays(
                [ids, round_trip], ["token_ids", "round_trip"]
            )

        return map_texts(encode, "text", _ENCODED_SCHEMA)

    def _encode_chains(self, long_docs: DataFrame) -> DataFrame:
        """Encode each distinct multi-chunk ``text``, returning ``encoded`` keyed by the text's digest, ``chain``."""
        lattice = self._shared
        max_piece_len = self._lattice.longest_piece

        def compute_transfer_matrices(chunks: pa.Array) -> pa.Array:
            runs = (
                (lattice.value.transfer(**chunk), run)
                for chunk, run in groupby(scalar.as_py() for scalar in chunks)
            )
            return as_cells([matrix for matrix, run in runs for _ in run])

        chunks = long_docs.select(
            "chain", F.posexplode(self._chunks()).alias("step", "chunk")
        )
        chunks = chunks.dropDuplicates(["chain", "step"])
        chunks = materialize(
            chunks.withColumn(
                "matrix", F.arrow_udf(compute_transfer_matrices, MATRIX_TYPE)("chunk")
            )
        )
        start_expr = f"chunk.begin + entry % {max_piece_len}"
        stop_expr = f"chunk.end + exit % {max_piece_len}"
        aligned_text = F.expr(
            f"substring(chunk.text, {start_expr} + 1, {stop_expr} - ({start_expr}))"
        )
        return (
            chunks.join(decode_best_path(chunks), ["chain", "step"])
            .withColumn(
                "ids",
                map_texts(
                    lambda texts: lattice.value.encode(texts),
                    aligned_text,
                    "array<int>",
                ),
            )
            .groupBy("chain")
            .agg(
                F.expr(
                    "flatten(sort_array(collect_list(struct(step, ids))).ids) AS token_ids"
                )
            )
            .withColumn(
                "round_trip", F.sha2(self.decode("token_ids"), 256) == F.col("chain")
            )
            .select("chain", F.struct("token_ids", "round_trip").alias("encoded"))
        )

    def _chunks(self) -> Column:
        """Split the normalised text into ``begin``-to-``end`` chunks, each with the context needed to match pieces."""
        lattice = self._shared
        chunk_chars = self._chunk_chars
        context_chars = self._lattice.context

        def slice_chunk(text: str, begin: int) -> tuple[str, int, int]:
            offset = max(begin - context_chars, 0)
            end = min(begin + chunk_chars, len(text))
            return text[offset : end + context_chars], begin - offset, end - offset

        def split_into_chunks(texts: pa.Array) -> pa.Array:
            normalised = lattice.value.normalise(texts).to_pylist()
            chunks = [
                [
                    slice_chunk(text, begin)
                    for begin in range(0, len(text) or 1, chunk_chars)
                ]
                for text in normalised
            ]
            return pa.array(chunks, pa.list_(_CHUNK_TYPE))

        return map_texts(
            split_into_chunks,
            "text",
            "array<struct<text: string, begin: int, end: int>>",
        )

    def _collapse_unknown(self, encoded: DataFrame) -> DataFrame:
        if (unk_id := self._lattice.collapsing_id) is None:
            return encoded
        collapse_expr = f"filter(token_ids, (id, i) -> i = 0 OR id <> {unk_id} OR token_ids[i - 1] <> {unk_id})"
        return compute_once(encoded, "token_ids", F.col("token_ids")).withColumn(
            "token_ids", F.expr(collapse_expr)
        )
