"""Find record boundaries in independently read byte ranges of a file.

Whether a newline or comma terminates a record depends on all preceding quotes in the file. However, the parser can
only enter a range in one of three states. Each range is therefore summarized as one :class:`Move` per entry state, and
a prefix scan over those summaries resolves the actual state. Splits follow an ASCII byte, so never fall mid-character.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

# NUL bytes are ignored. A quote only opens a quoted field at the start of the field; embedded quotes are doubled.
_QUOTED_PATTERN = rb'\0*+"[^"]*+(?:"\0*+"[^"]*+)*+"'
_FIELD_PATTERN = rb'(?:%b|(?!\0*+"))[^,\r\n]*+' % _QUOTED_PATTERN
_RECORDS_AND_REMAINDER_PATTERN = re.compile(
    rb"((?:(?:%b,)*+%b[\r\n])*+)(?:%b,)*+(?:%b)?+\0*+"
    % (_FIELD_PATTERN, _FIELD_PATTERN, _FIELD_PATTERN, _QUOTED_PATTERN)
)
# Prefixes that put the CSV parser in each state: where a quote would open or reopen a field, unquoted, quoted.
_CSV_STATE_PREFIXES = (b"", b"x", b'"')

# Prefixes for the JSON parser states: outside a string, inside a string, after a backslash in a string.
_JSON_STATE_PREFIXES = (b"", b'"', b'"\\')
_ESCAPE_PATTERN = re.compile(rb"(?s)\\.")
_IS_STRUCTURAL = np.isin(np.arange(256), list(b'"[]{},'))
_DEPTH_DELTA = np.isin(np.arange(256), list(b"[{")).astype(np.int64) - np.isin(
    np.arange(256), list(b"]}")
)
_COMMIT_LIST_OR_BRACKET_PATTERN = re.compile(
    rb'(?s)("commits"\s*:\s*\[)|"(?:[^"\\]|\\.)*+"?|[\[\]{}]'
)


class Move(NamedTuple):
    """The parser's state transition over a byte range for one entry state. Depths are relative to the range start."""

    state: int
    cut: int | None
    """The offset after the last separator at the minimum nesting depth (``lowest``)."""
    depth: int = 0
    lowest: int = 0


def moves(data: bytes, is_json: bool) -> list[Move]:
    """Compute a byte range's transition for each possible entry state."""
    compute_transition, prefixes = (
        (_compute_json_transition, _JSON_STATE_PREFIXES)
        if is_json
        else (_compute_csv_transition, _CSV_STATE_PREFIXES)
    )
    return [compute_transition(prefix + data, len(prefix)) for prefix in prefixes]


def cuts(ranges: Iterable[tuple[int, Sequence[Move]]]) -> Iterator[int]:
    """Yield record start offsets, at most one per range, given each range's start offset and :func:`moves`."""
    state = depth = 0
    for start, transitions in ranges:
        transition = transitions[state]
        if depth + transition.lowest < 0:
            return
        if depth + transition.lowest == 0 and transition.cut:
            yield start + transition.cut
        state = transition.state
        depth = depth + transition.depth


def find_commit_list_start(head: bytes) -> int | None:
    """Return the offset after the opening bracket of a report's ``commits`` array, or None if it is not in ``head``."""
    depth = 0
    for match in _COMMIT_LIST_OR_BRACKET_PATTERN.finditer(head):
        if match[1] and depth == 1:
            return match.end()
        depth += 1 if match[1] else _DEPTH_DELTA[match[0][0]]
    return None


def _compute_csv_transition(data: bytes, n_added: int) -> Move:
    match = _RECORDS_AND_REMAINDER_PATTERN.match(data)
    next_byte = data[match.end() : match.end() + 1]
    return Move(
        bool(next_byte) + (next_byte == b'"'),
        match.end(1) - n_added if match[1] else None,
    )


def _compute_json_transition(data: bytes, n_added: int) -> Move:
    masked_bytes = np.frombuffer(_ESCAPE_PATTERN.sub(b"  ", data), np.uint8)
    offsets = np.flatnonzero(_IS_STRUCTURAL[masked_bytes])
    is_quote = masked_bytes[offsets] == ord('"')
    offsets = offsets[np.cumsum(is_quote) % 2 == 0]
    depth_deltas = _DEPTH_DELTA[masked_bytes[offsets]]
    min_depth = int(np.cumsum(depth_deltas).min(initial=0))
    comma_offsets = offsets[
        (masked_bytes[offsets] == ord(",")) & (np.cumsum(depth_deltas) == min_depth)
    ]
    state = int(is_quote.sum() % 2 * (1 + (masked_bytes[-1] == ord("\\"))))
    return Move(
        state,
        int(comma_offsets[-1]) + 1 - n_added if len(comma_offsets) else None,
        int(depth_deltas.sum()),
        min_depth,
    )
