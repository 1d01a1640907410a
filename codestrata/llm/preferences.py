"""Chat formatting for preference training: a shared prompt plus chosen and rejected completions with loss masks."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codestrata.frames import with_group_aggregates
from codestrata.keyfilter import build_bloom_filter_condition
from codestrata.operators.running import with_global_prefix_sum
from codestrata.runtime import materialize_with_metrics

TURNS_PER_PART = 1024

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a rendered turn: ``before_role``, role, ``after_role``, text, ``end_of_turn``, ``separator``.

    The loss covers the text and ``end_of_turn`` of the turns in ``trained_roles``. Texts are not escaped, so the
    tokenizer should be configured not to parse markers inside them as special tokens.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""

        def render_turn(turn: Column) -> Column:
            header = F.lit(self.before_role), turn.role, F.lit(self.after_role)
            return F.concat(
                *header, turn.text, F.lit(self.end_of_turn + self.separator)
            )

        return F.array_join(F.transform(turns, render_turn), "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask spans for :meth:`render`, as zero-based code point offsets with ``stop`` exclusive."""

        def accumulate_spans(state: Column, turn: Column) -> Column:
            start = (
                state.offset
                + F.length(turn.role)
                + len(self.before_role + self.after_role)
            )
            stop = start + F.length(turn.text) + len(self.end_of_turn)
            extended = F.array_append(
                state.spans, F.struct(start.alias("start"), stop.alias("stop"))
            )
            spans = F.when(turn.role.isin(*self.trained_roles), extended).otherwise(
                state.spans
            )
            return F.struct(
                (stop + len(self.separator)).alias("offset"), spans.alias("spans")
            )

        initial_state = F.expr(
            "struct(0 AS offset, CAST(array() AS array<struct<start: int, stop: int>>) AS spans)"
        )
        return F.aggregate(
            turns, initial_state, accumulate_spans, lambda state: state.spans
        )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return one row per ``conv_id`` with the rendered shared prompt and the completion of each side.

    Both inputs need ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The ``prompt`` is the
    longest common prefix of turns, compared by number, role and text. ``chosen`` and ``rejected`` are the remaining
    turns of each side, and ``chosen_mask`` and ``rejected_mask`` are their spans that count towards the loss.
    ``trainable`` is true if both completions contain a trained turn. It is false for identical conversations, whose
    completions are empty, and when one side is missing.

    Rows are deduplicated, and ties on turn number are ordered by role and text. A null turn number sorts just before
    turn 0, a null role becomes ``unknown``, a null text becomes empty, and a null id is treated as a regular id. Empty
    inputs produce no rows.

    Blocks of about ``turns_per_part`` turns are compared and rendered in parallel; the block size does not affect the
    result. A single task then concatenates each pair's blocks. For conversations too long to fit in a single value,
    see :func:`preference_turns`.
    """
    rendered = _split_prompt_and_responses(chosen, rejected, turns_per_part).select(
        "block",
        F.size("prompt").alias("n_prompt_turns"),
        *(
            template.render(F.col(segment)).alias(segment)
            for segment in ("prompt", *_SIDES)
        ),
        *(template.mask(F.col(side)).alias(f"{side}_mask") for side in _SIDES),
    )
    pairs = rendered.groupBy("block.conv_id").agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("parts")
    )
    return pairs.selectExpr(
        "conv_id",
        "aggregate(parts.n_prompt_turns, 0, (total, n) -> total + n) AS n_prompt_turns",
        *(
            f"array_join(parts.{segment}, '') AS {segment}"
            for segment in ("prompt", *_SIDES)
        ),
        *map(_merged_loss_mask_sql, _SIDES),
    ).withColumn(
        "trainable", F.expr("size(chosen_mask) > 0 AND size(rejected_mask) > 0")
    )


def preference_turns(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Like :func:`format_preferences`, but return one row per turn so that no task has to hold a whole conversation.

    ``segment`` is ``prompt``, ``chosen`` or ``rejected``. Concatenating a segment's ``rendered`` turns, ordered by
    ``turn``, ``role`` and ``text``, reproduces that segment. ``mask`` holds the turn's loss span, if any.
    """
    segments = ", ".join(f"'{segment}', {segment}" for segment in ("prompt", *_SIDES))
    turns = _split_prompt_and_responses(chosen, rejected, turns_per_part).selectExpr(
        "block.conv_id", f"explode(map({segments}))"
    )
    single_turn = F.array("each")
    return turns.selectExpr(
        "conv_id", "key AS segment", "explode(value) AS each"
    ).select(
        "conv_id",
        "segment",
        "each.*",
        template.render(single_turn).alias("rendered"),
        F.when(F.col("segment") == "prompt", F.array())
        .otherwise(template.mask(single_turn))
        .alias("mask"),
    )


def _split_prompt_and_responses(
    chosen: DataFrame, rejected: DataFrame, turns_per_part: int
) -> DataFrame:
    """Split each ``block`` of a pair's turns into ``prompt``, ``chosen`` and ``rejected`` arrays."""
    turn = F.expr(
        "struct(turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text)"
    )
    block = F.expr(
        f"struct(conv_id, floor(coalesce(turn, 0) / {turns_per_part:d}) AS numbers, 0L AS run) AS block"
    )
    chosen_turns, rejected_turns = (
        turns.select(
            block,
            turn.alias("turn"),
            *(F.lit(side == source_side).alias(side) for side in _SIDES),
        )
        for source_side, turns in zip(_SIDES, (chosen, rejected))
    )
    matches_sql = "concat(zip_with(chosen, rejected, (ours, theirs) -> ours <=> theirs), array(false))"
    blocks = (
        _split_large_blocks(chosen_turns.union(rejected_turns), 2 * turns_per_part)
        .groupBy("block")
        .agg(
            *(
                F.sort_array(F.collect_set(F.when(F.col(side), F.col("turn")))).alias(
                    side
                )
                for side in _SIDES
            )
        )
        .withColumn(
            "n_agreeing", F.expr(f"int(array_position({matches_sql}, false)) - 1")
        )
    )
    diff_flags = blocks.selectExpr(
        "block.conv_id", "block", "chosen <> rejected AS differs"
    )
    first_diffs = with_group_aggregates(
        diff_flags, ["conv_id"], "min(IF(differs, block, NULL)) AS fork"
    ).select("block", "fork")
    n_shared = "IF(block > fork, 0, n_agreeing)"
    return blocks.join(first_diffs, "block").selectExpr(
        "block",
        f"slice(chosen, 1, {n_shared}) AS prompt",
        *(f"slice({side}, {n_shared} + 1, size({side})) AS {side}" for side in _SIDES),
    )


def _split_large_blocks(turns: DataFrame, max_turns: int) -> DataFrame:
    """Split each ``block`` into runs of at most ``max_turns`` distinct turns, with the same boundaries on both sides.

    Turn numbers are heavily skewed when conversations share an id or have none. Oversized blocks are detected without
    reading the texts, and only their turns are ranked, using a global sort.
    """
    oversized, n_oversized = materialize_with_metrics(
        turns.groupBy("block").count().where(F.col("count") > max_turns), "count(*)"
    )
    if not n_oversized:
        return turns
    maybe_oversized = build_bloom_filter_condition(oversized, ["block"], n_oversized)
    distinct_turns = (
        turns.where(maybe_oversized)
        .groupBy("block", "turn")
        .agg(*(F.max(side).alias(side) for side in _SIDES))
    )
    ranked = with_global_prefix_sum(
        distinct_turns.withColumn("n", F.lit(1)), "n", ["block", "turn"]
    )
    run = F.expr(f"(sum_before - first_rank) div {max_turns:d}")
    with_first_rank = with_group_aggregates(
        ranked, ["block"], "min(sum_before) AS first_rank"
    )
    return turns.where(~maybe_oversized).union(
        with_first_rank.select(F.col("block").withField("run", run), "turn", *_SIDES)
    )


def _merged_loss_mask_sql(side: str) -> str:
    """Return SQL that concatenates the mask spans of all ``parts``, offset by the length of the preceding parts."""
    shift_span_sql = "span -> struct(span.start + so_far.length AS start, span.stop + so_far.length AS stop)"
    return f"""aggregate(
        parts,
        struct(0 AS length, CAST(array() AS array<struct<start: int, stop: int>>) AS spans),
        (so_far, part) -> struct(
            so_far.length + length(part.{side}) AS length,
            concat(so_far.spans, transform(part.{side}_mask, {shift_span_sql})) AS spans),
        so_far -> so_far.spans
    ) AS {side}_mask"""
