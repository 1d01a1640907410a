"""Byte-level token alignment between a byte-level BPE tokenizer (A) and a SentencePiece model (B).

Token boundaries shared by both tokenizers split a text into *groups*. Each A token is *linked* to each B token in its
group. Neither tokenizer merges across the start of a word, so every distinct word is encoded and aligned only once.
"""

import json
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

DEFAULT_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")

_WORD_START = "▁"
_SPACE_BYTE = 0x20
# Possible lead bytes of a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
# Bytes that a byte-level vocabulary maps to themselves. The rest map to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_WORDS_PER_CALL = 2**13
_CACHE_BYTES = 48 * 2**20


@dataclass(frozen=True)
class TokenizerPair:
    """The contents of the two tokenizer files, deserialized lazily in the process that encodes the texts."""

    byte_level_json: str
    piece_model: bytes

    @classmethod
    def read(
        cls, byte_level_path: str | None = None, piece_path: str | None = None
    ) -> "TokenizerPair":
        """Load two local tokenizer files, defaulting to :data:`DEFAULT_TOKENIZER_FILES` under ``TOKENIZER_DIR``."""
        a_path, b_path = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], default))
            for path, default in zip(
                (byte_level_path, piece_path), DEFAULT_TOKENIZER_FILES
            )
        )
        return cls(a_path.read_text(encoding="utf-8"), b_path.read_bytes())

    def words(self, texts: pa.Array) -> pa.ListArray:
        """Prefix each text with a space and split it where both tokenizers must start a new token.

        Splits occur before each space that is neither preceded by a space nor followed by whitespace. If a tokenizer
        could merge across such a space, the whole text is treated as one word. An empty text has no words.
        """
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
        )
        offsets = _sizes_to_offsets(pc.binary_length(prefixed).to_numpy())
        data = np.frombuffer(prefixed.buffers()[2], np.uint8, offsets[-1])
        is_start = np.zeros(len(data) + 1, bool)
        is_start[offsets] = True
        if self._stops_at_words:
            spaces = np.flatnonzero(data[1:-1] == _SPACE_BYTE) + 1
            is_start[
                spaces[
                    (data[spaces - 1] != _SPACE_BYTE)
                    & ~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]
                ]
            ] = True
        starts = np.flatnonzero(is_start).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), prefixed.buffers()[2]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, offsets).astype(np.int32), words
        )

    def align(self, words: pa.Array) -> pa.RecordBatch:
        """Return whether each ``word`` round-trips in both tokenizers (``faithful``), and if so its groups and links.

        ``groups`` has the format ``a1,a2|b1;a3|b2,b3;``. ``links`` holds each distinct id pair of a group once,
        weighted by its link count, so a long run of one character never expands to the full cross product.
        """
        texts = words.to_pylist()
        a = [
            encoding.ids
            for encoding in self._byte_level.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        b = self._pieces.encode([text[1:] for text in texts], num_threads=1)
        sides = [
            _Side(pa.array(ids, pa.list_(pa.int32())), table)
            for ids, table in zip((a, b), self._token_bytes)
        ]
        is_lossless = pc.and_(
            *(pc.equal(side.decoded(), words.cast(pa.binary())) for side in sides)
        )
        a, b = (side.only(is_lossless) for side in sides)

        group_ends = np.intersect1d(a.ends, b.ends)
        a_groups = np.searchsorted(group_ends, a.ends)
        b_groups = np.searchsorted(group_ends, b.ends)
        word_offsets = np.append(a_groups, len(group_ends))[a.bounds]
        links, link_offsets = _compute_alignment_links(a_groups, a.ids, b_groups, b.ids)
        cumulative_links = _sizes_to_offsets(
            np.bincount(a_groups) * np.bincount(b_groups)
        )

        sort_order = np.argsort(np.concatenate([a_groups, b_groups]), kind="stable")
        formatted_ids = pa.concat_arrays(
            [
                _format_token_ids(a.ids, a_groups, "|"),
                _format_token_ids(b.ids, b_groups, ";"),
            ]
        ).take(sort_order)
        return pa.record_batch(
            {
                "word": words,
                "faithful": is_lossless,
                "n_a": np.diff(a.bounds),
                "n_b": np.diff(b.bounds),
                "n_groups": np.diff(word_offsets).astype(np.int32),
                "n_links": np.diff(cumulative_links[word_offsets]),
                "groups": pc.binary_join(
                    pa.ListArray.from_arrays(a.bounds + b.bounds, formatted_ids), ""
                ),
                "links": pa.ListArray.from_arrays(
                    link_offsets[word_offsets].astype(np.int32), links
                ),
            }
        )

    def spans(self, groups: pa.Array) -> pa.RecordBatch:
        """Parse serialized ``groups`` into one row per group: ``text`` index, group number, byte range and ids."""
        group_lists = pc.split_pattern(
            pc.if_else(pc.equal(groups, ""), None, groups), ";"
        )
        sides = pc.split_pattern(group_lists.flatten(), "|")
        a_ids, b_ids = (
            pc.split_pattern(pc.list_element(sides, i), ",").cast(pa.list_(pa.int32()))
            for i in (0, 1)
        )
        a = _Side(a_ids, self._token_bytes[0])
        text_idx = pc.list_parent_indices(group_lists).to_numpy()
        offsets = np.append(0, a.ends)[a.bounds]
        first_group = np.searchsorted(text_idx, text_idx)
        text_start = offsets[first_group] + 1
        span_columns = {
            "start": np.maximum(offsets[:-1] - text_start, 0),
            "stop": offsets[1:] - text_start,
        }
        index_columns = {
            "text": text_idx,
            "group_no": np.arange(len(text_idx)) - first_group,
        }
        return pa.record_batch(
            index_columns | span_columns | {"a_ids": a_ids, "b_ids": b_ids}
        )

    def tokens(self, a_ids: pa.Array, b_ids: pa.Array) -> pa.StructArray:
        """Look up the token bytes for each id pair, as ``a_token`` and ``b_token``."""
        a_vocab, b_vocab = self._token_bytes
        return pa.StructArray.from_arrays(
            [a_vocab.take(a_ids), b_vocab.take(b_ids)], ["a_token", "b_token"]
        )

    @cached_property
    def _byte_level(self) -> "tokenizers.Tokenizer":
        # Spark allocates one core per task; the library would otherwise start a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_str(self.byte_level_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _pieces(self) -> "sentencepiece.SentencePieceProcessor":
        return sentencepiece.SentencePieceProcessor(model_proto=self.piece_model)

    @cached_property
    def _token_bytes(self) -> tuple[pa.Array, pa.Array]:
        """Lookup tables from token id to bytes, for A and B."""
        non_printable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
        byte_decoder = {256 + index: byte for index, byte in enumerate(non_printable)}
        a_tokens = (
            self._byte_level.id_to_token(id_) or ""
            for id_ in range(self._byte_level.get_vocab_size())
        )
        a_vocab = [
            token.translate(byte_decoder).encode("latin-1", "replace")
            for token in a_tokens
        ]
        b_vocab = [
            (
                bytes([int(piece[1:-1], 16)])
                if self._pieces.is_byte(id_)
                else piece.replace(_WORD_START, " ").encode()
            )
            for id_, piece in enumerate(
                self._pieces.id_to_piece(list(range(len(self._pieces))))
            )
        ]
        return pa.array(a_vocab, pa.binary()), pa.array(b_vocab, pa.binary())

    @cached_property
    def _stops_at_words(self) -> bool:
        config = json.loads(self.byte_level_json)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        return (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and all(token["special"] for token in config.get("added_tokens") or ())
            and not any(
                b" " in piece.lstrip(b" ") for piece in self._token_bytes[1].to_pylist()
            )
        )


class TextAligner:
    """Aligns batches of texts, keeping a bounded cache of word alignments across batches."""

    def __init__(self, tokenizer_pair: TokenizerPair):
        self._tokenizers = tokenizer_pair
        self._known = tokenizer_pair.align(pa.array([], pa.string()))

    def align(self, texts: pa.Array) -> tuple[dict[str, pa.Array], pa.RecordBatch]:
        """Return per-text counts and ``groups``, and the ``a_id``, ``b_id``, ``weight`` and ``text`` of every link.

        A text yields no tokens if any of its words fails to round-trip through either tokenizer.
        """
        words = self._tokenizers.words(texts)
        rows, offsets = self._rows_of(words.values), words.offsets.to_numpy()
        n_lossy = np.diff(
            _sizes_to_offsets(
                ~self._known["faithful"].to_numpy(zero_copy_only=False)[rows]
            )[offsets]
        )
        n_words = np.where(n_lossy == 0, np.diff(offsets), 0)
        rows, offsets = rows[
            np.repeat(n_lossy == 0, np.diff(offsets))
        ], _sizes_to_offsets(n_words)

        count_columns = ("n_a", "n_b", "n_groups", "n_links")
        columns = {
            name: pa.array(
                np.diff(_sizes_to_offsets(self._known[name].to_numpy()[rows])[offsets])
            )
            for name in count_columns
        }
        groups = pa.ListArray.from_arrays(
            offsets.astype(np.int32), self._known["groups"].take(rows)
        )
        columns["groups"] = pc.ascii_rtrim(pc.binary_join(groups, ""), ";")

        links = self._known["links"].take(rows)
        text_idx = np.repeat(
            np.arange(len(texts), dtype=np.int32),
            np.diff(links.offsets.to_numpy()[offsets]),
        )
        return columns, pa.RecordBatch.from_struct_array(links.values).append_column(
            "text", pa.array(text_idx)
        )

    def _rows_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache row, aligning cache misses. An oversized cache evicts entries not in ``words``."""
        encoded = words.dictionary_encode()
        if self._known.nbytes > _CACHE_BYTES:
            self._known = self._known.filter(
                pc.is_in(self._known["word"], encoded.dictionary)
            )
        dict_indices = (
            pc.index_in(self._known["word"], encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        rows = np.full(len(encoded.dictionary), -1)
        rows[dict_indices[dict_indices >= 0]] = np.flatnonzero(dict_indices >= 0)
        misses = encoded.dictionary.filter(rows < 0)
        rows[rows < 0] = len(self._known) + np.arange(len(misses))
        chunks = (
            misses[start : start + _WORDS_PER_CALL]
            for start in range(0, len(misses), _WORDS_PER_CALL)
        )
        self._known = pa.concat_batches(
            [self._known, *map(self._tokenizers.align, chunks)]
        )
        return rows[encoded.indices.to_numpy()]


@dataclass(frozen=True)
class _Side:
    """One tokenizer's token ids for a batch of words."""

    lists: pa.ListArray
    token_bytes: pa.Array

    def decoded(self) -> pa.Array:
        return pc.binary_join(
            pa.ListArray.from_arrays(self.bounds, self.token_bytes.take(self.ids)), b""
        )

    def only(self, kept: pa.Array) -> "_Side":
        return _Side(
            pc.if_else(kept, self.lists, pa.scalar([], self.lists.type)),
            self.token_bytes,
        )

    @cached_property
    def ids(self) -> np.ndarray:
        return self.lists.flatten().to_numpy()

    @cached_property
    def bounds(self) -> np.ndarray:
        return _sizes_to_offsets(self.lists.value_lengths().to_numpy()).astype(np.int32)

    @cached_property
    def ends(self) -> np.ndarray:
        """The end byte offset of each token in the concatenated words."""
        return np.cumsum(
            pc.binary_length(self.token_bytes).to_numpy()[self.ids], dtype=np.int64
        )


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _format_token_ids(ids: np.ndarray, groups: np.ndarray, terminator: str) -> pa.Array:
    """Format each id in decimal, followed by a comma, or by ``terminator`` if it is the last in its group."""
    is_last = np.diff(groups, append=-1) != 0
    return pc.binary_join_element_wise(
        pa.array(ids).cast(pa.string()), pc.if_else(is_last, terminator, ","), ""
    )


def _compute_alignment_links(
    a_groups: np.ndarray, a_ids: np.ndarray, b_groups: np.ndarray, b_ids: np.ndarray
) -> tuple[pa.StructArray, np.ndarray]:
    """Return the distinct id pairs of each group with their ``weight``, and the offsets of each group's pairs."""
    a_keys, a_counts = np.unique(a_groups << 32 | a_ids, return_counts=True)
    b_keys, b_counts = np.unique(b_groups << 32 | b_ids, return_counts=True)
    b_sizes = np.bincount(b_keys >> 32)
    group_idx = a_keys >> 32
    a_idx = np.repeat(np.arange(len(a_keys)), b_sizes[group_idx])
    b_idx = (
        np.arange(len(a_idx))
        + (
            _sizes_to_offsets(b_sizes)[group_idx]
            - _sizes_to_offsets(b_sizes[group_idx])[:-1]
        )[a_idx]
    )
    fields = (
        a_keys[a_idx].astype(np.int32),
        b_keys[b_idx].astype(np.int32),
        a_counts[a_idx] * b_counts[b_idx],
    )
    return pa.StructArray.from_arrays(
        fields, ["a_id", "b_id", "weight"]
    ), _sizes_to_offsets(np.bincount(group_idx) * b_sizes)
