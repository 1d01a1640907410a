"""Compute a longest common subsequence (LCS) of two lists of line hashes in linear memory.

The LCS is the longest increasing subsequence of the matches between equal hashes (Hunt and Szymanski, 1977).
Frequent lines, such as a lone brace, can make the number of matches quadratic. The lists are then split at a point on
an optimal alignment (Hirschberg, 1975), found using bit-parallel rows of the LCS table (Crochemore et al., 2001).
"""

from bisect import bisect_left
from collections import defaultdict
from functools import lru_cache
from itertools import accumulate, takewhile
from operator import add

MATCHES_PER_LINE = 16

_Lines = list[tuple[int, int]]
"""A list of (line number, line hash) pairs."""


def edits(old: list[int], new: list[int]) -> list[tuple[int, int, int, int]]:
    """Return ``(old_start, old_stop, new_start, new_stop)`` for each hunk of lines outside the LCS."""
    hunks, old_start, new_start = [], 0, 0
    for old_index, new_index in [
        *_find_lcs_matches(list(enumerate(old)), list(enumerate(new))),
        (len(old), len(new)),
    ]:
        if old_index > old_start or new_index > new_start:
            hunks.append((old_start, old_index, new_start, new_index))
        old_start = old_index + 1
        new_start = new_index + 1
    return hunks


def sources(old: list[int], new: list[int]) -> list[int | None]:
    """Map each line of ``new`` to its index in ``old``, or None if it falls within one of the :func:`edits`."""
    if old == new:
        return list(range(len(new)))
    new_to_old = {
        new_index: old_index
        for old_index, new_index in _find_lcs_matches(
            list(enumerate(old)), list(enumerate(new))
        )
    }
    return [new_to_old.get(new_index) for new_index in range(len(new))]


def _find_lcs_matches(old: _Lines, new: _Lines) -> list[tuple[int, int]]:
    prefix = _match_common_prefix(old, new)
    old, new = old[len(prefix) :], new[len(prefix) :]
    suffix = _match_common_prefix(old[::-1], new[::-1])[::-1]
    old, new = old[: len(old) - len(suffix)], new[: len(new) - len(suffix)]

    common_hashes = {line_hash for _, line_hash in old}.intersection(
        line_hash for _, line_hash in new
    )
    old, new = (
        [entry for entry in side if entry[1] in common_hashes] for side in (old, new)
    )
    positions = _index_line_positions(new)
    if sum(len(positions[line_hash]) for _, line_hash in old) <= MATCHES_PER_LINE * (
        len(old) + len(new)
    ):
        return prefix + _increasing_matches(old, new, positions) + suffix

    first_half = old[: len(old) // 2]
    second_half = old[len(old) // 2 :]
    total_lengths = list(
        map(
            add,
            _compute_lcs_lengths(first_half, new),
            _compute_lcs_lengths(second_half[::-1], new[::-1])[::-1],
        )
    )
    split_index = total_lengths.index(max(total_lengths))
    return (
        prefix
        + _find_lcs_matches(first_half, new[:split_index])
        + _find_lcs_matches(second_half, new[split_index:])
        + suffix
    )


def _match_common_prefix(old: _Lines, new: _Lines) -> list[tuple[int, int]]:
    return [
        (old_line[0], new_line[0])
        for old_line, new_line in takewhile(
            lambda pair: pair[0][1] == pair[1][1], zip(old, new)
        )
    ]


def _index_line_positions(lines: _Lines) -> dict[int, list[int]]:
    positions = defaultdict(list)
    for position, (_, line_hash) in enumerate(lines):
        positions[line_hash].append(position)
    return positions


def _increasing_matches(
    old: _Lines, new: _Lines, positions: dict[int, list[int]]
) -> list[tuple[int, int]]:
    """Find the longest chain of matches by patience sorting, keeping for each length the one ending earliest in ``new``."""
    tails, chains = [], [None]
    for line_no, line_hash in old:
        for position in reversed(positions[line_hash]):
            length = bisect_left(tails, position)
            tails[length : length + 1] = [position]
            chains[length + 1 : length + 2] = [
                ((line_no, new[position][0]), chains[length])
            ]
    matches, chain = [], chains[-1]
    while chain:
        match, chain = chain
        matches.append(match)
    return matches[::-1]


def _compute_lcs_lengths(old: _Lines, new: _Lines) -> list[int]:
    """Return the LCS length of ``old`` with each prefix of ``new``."""
    positions = _index_line_positions(new)

    @lru_cache(256)
    def get_match_mask(line_hash: int) -> int:
        bits = bytearray(len(new) // 8 + 1)
        for position in positions[line_hash]:
            bits[position // 8] |= 1 << position % 8
        return int.from_bytes(bits, "little")

    row = all_ones = (1 << len(new)) - 1
    for _, line_hash in old:
        matched = row & get_match_mask(line_hash)
        row = ((row + matched) | (row - matched)) & all_ones
    return list(
        accumulate((bit == "0" for bit in reversed(f"{row:0{len(new)}b}")), initial=0)
    )
