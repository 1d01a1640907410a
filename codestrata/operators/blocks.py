"""Brace matching for source files stored one per row as an array of parts, such as tokens or statements.

Each task processes one file at a time, with no shuffle or sort across files. Positions are 0-based array indices.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codestrata.frames import compute_once


def with_blocks(
    rows: DataFrame,
    parts: str,
    opens: str = "endswith(part, '{')",
    closes: str = "endswith(part, '}')",
) -> DataFrame:
    """Add the ``blocks`` of the array ``parts`` in source order, and ``depths``, the nesting depth before each part.

    ``opens`` and ``closes`` are SQL predicates on ``part``. Each block has ``open`` and ``close`` positions and a
    ``level``, the nesting depth directly inside it. An unclosed block closes after the last part.
    """
    braces_expr = f"transform({parts}, (part, at) -> IF({opens} OR {closes}, struct(at AS at, {opens} AS opens), NULL))"
    indexed_expr = f"transform(array_compact({braces_expr}), (brace, n) -> struct(brace.at AS at, brace.opens AS opens, n AS n))"
    # A brace's level follows from n, the number of preceding braces, and k, the number of those of the same type.
    # Within a level, opening and closing braces alternate.
    level_exprs = (
        f"transform(filter(braces, brace -> {predicate}), (brace, k) -> struct({level} AS level, brace.n AS n))"
        for predicate, level in (
            ("brace.opens", "2 * k + 1 - brace.n"),
            ("NOT brace.opens", "brace.n - 2 * k"),
        )
    )
    matched_expr = f"""sort_array(transform(by_level, (brace, i) -> struct(
        braces[brace.n].at AS at, braces[brace.n].opens AS opens, brace.level AS level,
        IF(get(by_level, i + 1).level = brace.level, braces[by_level[i + 1].n].at, size({parts})) AS next)))"""
    blocks_expr = """transform(
        filter(braces, brace -> brace.opens), brace -> (brace.at AS open, brace.next AS close, brace.level AS level))"""
    leading_depths_expr = (
        f"array_repeat(0, coalesce(get(braces, 0).at + 1, size({parts})))"
    )
    depth_runs_expr = f"""transform(braces, (brace, n) -> array_repeat(
        brace.level - int(NOT brace.opens), coalesce(get(braces, n + 1).at, size({parts}) - 1) - brace.at))"""
    depths_expr = f"concat({leading_depths_expr}, flatten({depth_runs_expr}))"
    return (
        compute_once(rows, "braces", F.expr(indexed_expr))
        .transform(
            compute_once,
            "by_level",
            F.expr(f"sort_array(concat({', '.join(level_exprs)}))"),
        )
        .transform(compute_once, "braces", F.expr(matched_expr))
        .selectExpr(
            *rows.columns,
            f"inline(array(struct({blocks_expr} AS blocks, {depths_expr} AS depths)))",
        )
    )


def between(array_expr: str, start: str, end: str) -> str:
    """Return SQL that slices an array between positions ``start`` and ``end``, both exclusive."""
    return f"slice({array_expr}, {start} + 2, greatest({end} - ({start}) - 1, 0))"


def outside(
    array_expr: str, start: str, end: str, excluded_starts: str, excluded_ends: str
) -> str:
    """Return SQL like :func:`between`, omitting the inclusive ranges from ``excluded_starts`` to ``excluded_ends``.

    ``excluded_starts`` must be in ascending order. The ranges may be nested.
    """
    gap_starts = f"array_prepend(sort_array({excluded_ends}), {start})"
    gap_ends = f"array_append({excluded_starts}, {end})"
    return f"flatten(zip_with({gap_starts}, {gap_ends}, (ended, begun) -> {between(array_expr, 'ended', 'begun')}))"
