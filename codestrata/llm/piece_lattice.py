"""SentencePiece lattice over a span of text, with best-path (Viterbi) search in the max-plus semiring.

In a unigram model, a piece's weight is its score. In a BPE model, a piece has weight 0 if BPE-encoding it together
with the previous piece returns the same two pieces; otherwise the transition is invalid. A sequence is the BPE
encoding if and only if all adjacent pairs pass this test (Berglund and van der Merwe, 2023), so the best path matches
the model's own encoding.

User-defined symbols get a small score bonus in a unigram model. BPE never merges them and must take the longest match
wherever one starts, so the lattice contains no other piece covering that position.
"""

import re
import struct
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from codestrata.llm.tokens import (
    Splitter,
    TokenizedBatch,
    to_bytes_list,
    lengths_to_offsets,
    to_utf8_buffer,
    offsets_to_parent_indices,
    take_lists,
)

WORD_START = "▁"
UNKNOWN_SURFACE = " ⁇ "
UNKNOWN_TOKEN_PENALTY = 10.0
# Score per byte, excluding the first, of a user-defined symbol in a unigram model.
USER_SYMBOL_BONUS = 0.1

_MATCHES_KEY = ""
# Protobuf markers in the model file: the tag that starts a piece entry, and a user-defined symbol's trailing field.
_PIECE_TAG = b"\x0a"
_USER_DEFINED_TYPE = b"\x18\x04"
_MAX_CACHED_TRANSITIONS = 2**18
_REMEMBERED_BYTES = 16 * 2**20


class BoundaryState(NamedTuple):
    """State of a path at a chunk boundary: how far its last piece extends past it and, for BPE, that piece."""

    overhang: int = 0
    piece: str = ""


class _TransitionWeights(dict):
    """Lazily computed weight of each ``(previous, piece)`` transition, or None if the transition is invalid."""

    def __init__(self, scores: dict[str, float], symbols: set[str], is_bpe: bool):
        self._scores = {
            piece: score for piece, score in scores.items() if piece not in symbols
        }
        self._symbols, self._is_bpe = symbols, is_bpe
        self._unknown_score = min(self._scores.values()) - UNKNOWN_TOKEN_PENALTY

    def __missing__(self, transition: tuple[str, str]) -> float | None:
        previous, piece = transition
        if piece in self._symbols:
            return (
                0.0 if self._is_bpe else USER_SYMBOL_BONUS * (len(piece.encode()) - 1)
            )
        if not self._is_bpe:
            return self._scores.get(piece, self._unknown_score)
        if previous in self._symbols:
            return self["", piece]
        if len(self) >= _MAX_CACHED_TRANSITIONS:
            self.clear()
        self[transition] = (
            0.0
            if self._merged("".join(transition)) == [*filter(None, transition)]
            else None
        )
        return self[transition]

    def _merged(self, text: str) -> list[str]:
        parts = list(text)
        while len(parts) > 1:
            merge_scores = [
                self._scores.get(left + right, -np.inf)
                for left, right in zip(parts, parts[1:])
            ]
            best_index = merge_scores.index(max(merge_scores))
            if merge_scores[best_index] == -np.inf:
                break
            parts[best_index : best_index + 2] = [
                parts[best_index] + parts[best_index + 1]
            ]
        return parts


class _SegmentCache:
    """Size-bounded cache of token ids per segment, stored in flat arrays. The newest entries are evicted first."""

    def __init__(self):
        self._segments = pa.array([], pa.large_string())
        self._ids = np.zeros(0, np.int32)
        self._bounds = lengths_to_offsets([])

    def encode(
        self, tokens: TokenizedBatch, encode_segment: Callable[[bytes], bytes]
    ) -> pa.Array:
        """Return the token ids of segmented texts, calling ``encode_segment`` for packed ids on a cache miss."""
        if self._segments.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            n_retained = len(self._segments) // 2
            self._segments, self._bounds = (
                self._segments[:n_retained],
                self._bounds[: n_retained + 1],
            )
        matches = pc.index_in(self._segments, value_set=tokens.vocabulary)
        cache_indices = np.full(len(tokens.vocabulary), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = tokens.vocabulary.filter(pa.array(cache_indices < 0))
        cache_indices[cache_indices < 0] = len(self._segments) + np.arange(len(misses))

        encoded = [encode_segment(segment) for segment in to_bytes_list(misses)]
        end = self._bounds[-1]
        self._segments = pa.concat_arrays([self._segments, misses])
        self._ids = np.concatenate(
            [self._ids[:end], np.frombuffer(b"".join(encoded), np.int32)]
        )
        self._bounds = np.concatenate(
            [
                self._bounds[:-1],
                end + lengths_to_offsets([len(ids) // 4 for ids in encoded]),
            ]
        )
        positions, offsets = take_lists(self._bounds, cache_indices.take(tokens.ids))
        return pa.ListArray.from_arrays(
            offsets[tokens.bounds].astype(np.int32), self._ids.take(positions)
        )


class Lattice:
    """Lattice for a unigram or BPE model, using the SentencePiece library's vocabulary and normaliser.

    The search tables are built lazily on first use, so the driver never holds them.
    """

    def __init__(self, model: bytes):
        self._model = model
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        all_ids = list(range(processor.vocab_size()))
        self._pieces = processor.id_to_piece(all_ids)
        self._byte_ids = np.flatnonzero(processor.is_byte(all_ids)).tolist()
        self._is_control = np.array(processor.is_control(all_ids))
        self._is_ordinary = ~self._is_control & ~np.array(processor.is_unused(all_ids))
        self._is_ordinary[[processor.unk_id(), *self._byte_ids]] = False
        self._is_bpe = _is_bpe(processor)
        self._symbols = {
            self._pieces[index] for index in _parse_user_defined_ids(model)
        }
        self._forced = (
            _compile_longest_match_regex(self._symbols)
            if self._symbols and self._is_bpe
            else None
        )
        self._known = _SegmentCache()
        self.longest_piece = max(map(len, compress(self._pieces, self._is_ordinary)))
        # A piece's validity depends on its own characters and on any user-defined symbol that starts within it.
        self.context = self.longest_piece + max(map(len, self._symbols), default=0)
        # Without byte fallback, consecutive unknown characters collapse into a single token.
        self.collapsing_id = None if self._byte_ids else processor.unk_id()

    def __reduce__(self):
        return Lattice, (self._model,)

    @cached_property
    def _ids(self) -> dict[str, int]:
        return {
            self._pieces[index]: index
            for index in np.flatnonzero(self._is_ordinary).tolist()
        }

    @cached_property
    def _packed_ids(self) -> dict[str, bytes]:
        return {piece: struct.pack("=i", index) for piece, index in self._ids.items()}

    @cached_property
    def _trie(self) -> dict:
        return _build_trie(self._ids)

    @cached_property
    def _splitter(self) -> Splitter:
        return _build_segment_splitter(self._ids)

    @cached_property
    def _weights(self) -> _TransitionWeights:
        scores = dict(
            zip(self._ids, self._processor.get_score(list(self._ids.values())))
        )
        return _TransitionWeights(scores, self._symbols, self._is_bpe)

    @cached_property
    def _surfaces(self) -> pa.Array:
        """Decoding table: the surface bytes of every id, followed by every id's start-of-text variant."""
        surfaces = [piece.replace(WORD_START, " ").encode() for piece in self._pieces]
        surfaces[self._processor.unk_id()] = UNKNOWN_SURFACE.encode()
        for byte_value, index in enumerate(self._byte_ids):
            surfaces[index] = bytes([byte_value])
        dummy_prefix = (
            b" " if self._processor.normalize("a").startswith(WORD_START) else b""
        )
        start_surfaces = [
            text.removeprefix(dummy_prefix) if is_ordinary else text
            for text, is_ordinary in zip(surfaces, self._is_ordinary)
        ]
        return pa.array(surfaces + start_surfaces, pa.large_binary())

    def normalise(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normaliser to each text."""
        return pa.array(
            map(self._processor.normalize, texts.to_pylist()), pa.large_string()
        )

    def encode(self, normalised: pa.Array) -> pa.Array:
        """Return the token ids on each text's best path.

        Every path passes through the positions that no piece spans, so texts are split there and each distinct
        segment is searched independently, only once.
        """
        return self._known.encode(self._splitter(normalised), self._backtrace)

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each id list to bytes, or to null if the list is null or contains a null or out-of-range id."""
        vocab_size = len(self._is_control)
        ids = pc.list_flatten(token_ids).fill_null(-1).to_numpy()
        rows = offsets_to_parent_indices(
            lengths_to_offsets(pc.list_value_length(token_ids).fill_null(0).to_numpy())
        )
        out_of_range = (ids < 0) | (ids >= vocab_size)
        is_invalid = token_ids.is_null().to_numpy(zero_copy_only=False, writable=True)
        is_invalid[rows[out_of_range]] = True
        has_surface = ~out_of_range & ~self._is_control.take(ids, mode="clip")
        ids, rows = ids[has_surface], rows[has_surface]
        data, token_offsets = to_utf8_buffer(
            self._surfaces.take(ids + vocab_size * (np.diff(rows, prepend=-1) > 0))
        )
        offsets = token_offsets[np.searchsorted(rows, np.arange(len(token_ids) + 1))]
        texts = pa.Array.from_buffers(
            pa.large_binary(),
            len(token_ids),
            [None, *map(pa.py_buffer, (offsets, data))],
        )
        return pc.if_else(is_invalid, None, texts).cast(pa.binary())

    def transfer(self, text: str, begin: int, end: int) -> dict[tuple[int, int], float]:
        """Return the best-path weight from each state at ``begin`` to each at ``end``, up to an additive constant.

        ``text`` must extend ``context`` characters past both boundaries, or to the ends of the document. A state's id
        modulo ``longest_piece`` is its overhang.
        """

        def to_state_id(state: BoundaryState) -> int:
            return (
                self._ids.get(state.piece, -1) + 1
            ) * self.longest_piece + state.overhang

        return {
            (to_state_id(a), to_state_id(b)): weight
            for (a, b), weight in self._crossings(text, begin, end).items()
        }

    def _crossings(
        self, text: str, begin: int, end: int
    ) -> dict[tuple[BoundaryState, BoundaryState], float]:
        """Return the best-path weight for each pair of entry and exit states.

        The text between the first and last unspanned positions adds the same weight to every path, so it is skipped.
        """
        entries = self._states_at(text, begin)
        first_split = next(
            (
                position
                for position in range(begin, end)
                if self._is_unspanned(text, position)
            ),
            None,
        )
        if first_split is None:
            return {
                (a, b): weight
                for a in entries
                for b, weight in self._exits(text, begin, a, end).items()
            }
        last_split = next(
            position
            for position in reversed(range(begin, end))
            if self._is_unspanned(text, position)
        )
        prefix_weights = {
            a: max(exits.values())
            for a in entries
            if (exits := self._exits(text, begin, a, first_split))
        }
        suffix_weights = self._exits(text, last_split, BoundaryState(), end)
        return {
            (a, b): prefix + suffix
            for a, prefix in prefix_weights.items()
            for b, suffix in suffix_weights.items()
        }

    def _forward(
        self, text: str, start: int, last_piece: str, stop: int
    ) -> dict[int, tuple[float, str]]:
        """Run the Viterbi forward pass, mapping each position to the weight and last piece of its best path.

        One path per position is enough: unigram weights ignore the previous piece, and BPE has only one valid path.
        """
        best, furthest = {start: (0.0, last_piece)}, start
        weights, is_bpe = self._weights, self._is_bpe
        for position in range(start, stop):
            if position in best:
                (weight, previous), furthest = (
                    best[position],
                    position + self.longest_piece,
                )
                for piece in self._pieces_at(text, position):
                    end = position + len(piece)
                    if (
                        is_bpe
                        and end in best
                        or (edge_weight := weights[previous, piece]) is None
                    ):
                        continue
                    if end not in best or weight + edge_weight > best[end][0]:
                        best[end] = weight + edge_weight, piece
            elif position > furthest:
                break
        return best

    def _backtrace(self, segment: bytes) -> bytes:
        text = segment.decode()
        best = self._forward(text, 0, "", len(text))
        position = len(text)
        ids = []
        while position:
            piece = best[position][1]
            ids.append(self._packed_ids.get(piece) or self._packed_unknown(piece))
            position -= len(piece)
        return b"".join(reversed(ids))

    def _exits(
        self, text: str, begin: int, entry: BoundaryState, end: int
    ) -> dict[BoundaryState, float]:
        best = self._forward(text, begin + entry.overhang, entry.piece, end)
        exits = (
            (position - end, *best[position])
            for position in range(end, end + self.longest_piece)
            if position in best
        )
        return {
            BoundaryState(overhang, piece if self._is_bpe else ""): weight
            for overhang, weight, piece in exits
        }

    def _states_at(self, text: str, boundary: int) -> set[BoundaryState]:
        return {
            BoundaryState(start + len(piece) - boundary, piece if self._is_bpe else "")
            for start in range(max(boundary - self.longest_piece, 0), boundary)
            for piece in self._pieces_at(text, start)
            if start + len(piece) >= boundary
        } or {BoundaryState()}

    def _pieces_at(self, text: str, start: int) -> tuple[str, ...]:
        """Return the character at ``start``, even if unknown, and all longer matches, respecting forced symbols."""
        node = self._trie
        for character in text[start : start + self.longest_piece]:
            if character not in node:
                break
            node = node[character]
        pieces = node[_MATCHES_KEY] or (text[start],)
        if not self._forced or not (
            symbol_match := self._forced.search(text, start, start + self.context)
        ):
            return pieces
        return tuple(
            piece for piece in pieces if start + len(piece) <= symbol_match.start()
        ) or (symbol_match[0],)

    def _is_unspanned(self, text: str, position: int) -> bool:
        return (
            position == 0
            or self._splitter.cuts[
                text[position - 1].encode()[-1], text[position].encode()[0]
            ]
        )

    def _packed_unknown(self, character: str) -> bytes:
        ids = (
            [self._byte_ids[value] for value in character.encode()]
            if self._byte_ids
            else [self.collapsing_id]
        )
        return np.array(ids, np.int32).tobytes()


def _build_trie(pieces: dict[str, int]) -> dict:
    """Build a character trie. Under ``_MATCHES_KEY``, each node lists the first character and pieces on its path."""
    root = {_MATCHES_KEY: ()}
    for piece in sorted(pieces):
        node = root
        for character in piece:
            node = node.setdefault(
                character, {_MATCHES_KEY: node[_MATCHES_KEY] or (character,)}
            )
        if len(piece) > 1:
            node[_MATCHES_KEY] += (piece,)
    return root


def _parse_user_defined_ids(model: bytes) -> Iterator[int]:
    """Parse the ids of user-defined symbols from the model protobuf, since the library does not expose them.

    The file starts with one entry per piece, each prefixed with a one- or two-byte varint length.
    """
    index = end = 0
    while model.startswith(_PIECE_TAG, end):
        low, high = model[end + 1 : end + 3]
        end += 2 + low if low < 128 else 3 + (low - 128) + 128 * high
        if model.endswith(_USER_DEFINED_TYPE, 0, end):
            yield index
        index += 1


def _compile_longest_match_regex(symbols: set[str]) -> re.Pattern:
    return re.compile("|".join(map(re.escape, sorted(symbols, key=len, reverse=True))))


def _is_bpe(processor: SentencePieceProcessor) -> bool:
    """Detect a BPE model by attempting n-best encoding, which only unigram models support."""
    try:
        processor.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return True
    return False


def _build_segment_splitter(pieces: dict[str, int]) -> Splitter:
    """Build a splitter that splits at each character boundary unless its byte pair occurs at one inside a piece."""
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    for left, right in {pair for piece in pieces for pair in zip(piece, piece[1:])}:
        can_split[left.encode()[-1], right.encode()[0]] = False
    return Splitter(can_split, np.zeros(256, bool))
