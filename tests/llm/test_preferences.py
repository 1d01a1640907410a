"""Tests for formatting preference pairs as prompts and loss-masked completions. All chat turns are synthetic."""

import random
from collections import defaultdict
from os.path import commonprefix

import pytest

from codestrata.llm import preferences
from codestrata.llm.preferences import (
    ChatTemplate,
    format_preferences,
    preference_turns,
)
from tests.building import rows
from tests.llm.corpus import documents, uses_python_udf

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATE = ChatTemplate("<", ">", ".", "|", trained_roles=("bot",))
LONG_TEXT = "long " * 100_000


def make_conversation(conv_id, *texts):
    return [
        (conv_id, turn, ("me", "bot")[turn % 2], text)
        for turn, text in enumerate(texts)
    ]


def extract_span_texts(text, spans):
    return [text[span["start"] : span["stop"]] for span in spans]


@pytest.mark.parametrize("turns_per_part", [1024, 2, 1])
def test_pairs_split_at_first_differing_turn(spark, turns_per_part):
    null_key_turns = [
        (None, None, None, None),
        (None, 0, "me", "z"),
        (None, 0, "me", "y"),
    ]
    chosen = [
        *make_conversation(1, "hi", "😀 yes", "more", "good", "and", "same"),
        *make_conversation(2, "hi", "alike") * 2,
        *make_conversation(3, "alone", "here"),
        *make_conversation(4, "one", LONG_TEXT),
        *make_conversation(5, "short", "answer"),
        *null_key_turns,
        (None, 7, "bot", None),
    ]
    rejected = [
        *make_conversation(1, "hi", "😀 yes", "more", "b😀d", "and", "same"),
        *make_conversation(2, "hi", "alike"),
        *make_conversation(4, "other", "x"),
        *make_conversation(5, "short", "answer", "goes", "on"),
        *null_key_turns,
        (None, 7, "bot", "no"),
    ]
    input_dfs = (documents(spark, side, TURNS_SCHEMA) for side in (chosen, rejected))
    pairs = format_preferences(*input_dfs, TEMPLATE, turns_per_part)
    assert not uses_python_udf(pairs)
    actual = {
        row.conv_id: (
            *row[2:5],
            extract_span_texts(row.chosen, row[5]),
            extract_span_texts(row.rejected, row[6]),
            row.trainable,
        )
        for row in pairs.collect()
    }
    assert actual == {
        None: (
            "<unknown>.|<me>y.|<me>z.|",
            "<bot>.|",
            "<bot>no.|",
            ["."],
            ["no."],
            True,
        ),
        1: (
            "<me>hi.|<bot>😀 yes.|<me>more.|",
            "<bot>good.|<me>and.|<bot>same.|",
            "<bot>b😀d.|<me>and.|<bot>same.|",
            ["good.", "same."],
            ["b😀d.", "same."],
            True,
        ),
        2: ("<me>hi.|<bot>alike.|", "", "", [], [], False),
        3: ("", "<me>alone.|<bot>here.|", "", ["here."], [], False),
        4: (
            "",
            f"<me>one.|<bot>{LONG_TEXT}.|",
            "<me>other.|<bot>x.|",
            [f"{LONG_TEXT}."],
            ["x."],
            True,
        ),
        5: ("<me>short.|<bot>answer.|", "", "<me>goes.|<bot>on.|", [], ["on."], False),
    }


@pytest.mark.parametrize(("conv_id", "turn"), [(7, 3), (None, None)])
def test_skewed_turn_number_is_split_across_parts(spark, conv_id, turn):
    texts = [f"{number:04d}" for number in range(3000)]
    input_dfs = [
        documents(
            spark,
            [
                *((conv_id, turn, "bot", text) for text in side),
                *make_conversation(1, "hi", "yes") * 200,
            ],
            TURNS_SCHEMA,
        )
        for side in (texts * 2, texts[:1234] + texts[1235:])
    ]
    short_pair, long_pair = (
        format_preferences(*input_dfs, TEMPLATE, turns_per_part=50)
        .orderBy("n_prompt_turns")
        .collect()
    )
    assert (short_pair.conv_id, short_pair.prompt) == (1, "<me>hi.|<bot>yes.|")
    assert (long_pair.conv_id, long_pair.n_prompt_turns, long_pair.trainable) == (
        conv_id,
        1234,
        True,
    )
    for name, expected in {
        "prompt": texts[:1234],
        "chosen": texts[1234:],
        "rejected": texts[1235:],
    }.items():
        assert long_pair[name] == "".join(f"<bot>{text}.|" for text in expected)
    assert extract_span_texts(long_pair.rejected, long_pair.rejected_mask) == [
        f"{text}." for text in texts[1235:]
    ]

    part_sizes = preferences._split_prompt_and_responses(*input_dfs, 50).selectExpr(
        "size(prompt) + size(chosen)"
    )
    assert rows(part_sizes) == [(2,), *[(100,)] * 30]


def reference_render_chat(turns):
    text, spans = "", []
    for _, role, content in turns:
        text += f"<{role}>"
        spans += [(len(text), len(text) + len(content) + 1)] * (role == "bot")
        text += f"{content}.|"
    return text, spans


@pytest.mark.parametrize("turns_per_part", [1024, 3])
def test_per_pair_and_per_turn_outputs_match_reference(spark, turns_per_part):
    rng = random.Random(5)

    def make_turn(number):
        return (
            number,
            rng.choice(["me", "bot"]),
            "".join(rng.choices("aé😀 ", k=rng.randrange(4))),
        )

    def make_pair(numbers, split_at):
        chosen = [make_turn(number) for number in numbers]
        return chosen, [
            *chosen[:split_at],
            *map(make_turn, numbers[split_at : rng.randint(split_at, len(numbers))]),
        ]

    pairs = [
        make_pair(range(n), rng.randint(0, n)) for n in rng.choices(range(1, 15), k=60)
    ]
    for numbers in (range(1026), [0, 2000, 4000]):
        prefix = [make_turn(number) for number in numbers[:-1]]
        pairs.append(
            tuple([*prefix, (numbers[-1], "bot", answer)] for answer in ("good", "bad"))
        )
    expected = []
    for conv_id, pair in enumerate(pairs):
        prompt = commonprefix(pair)
        (chosen, chosen_mask), (rejected, rejected_mask) = (
            reference_render_chat(side[len(prompt) :]) for side in pair
        )
        texts = reference_render_chat(prompt)[0], chosen, rejected
        expected.append(
            (
                conv_id,
                len(prompt),
                *texts,
                chosen_mask,
                rejected_mask,
                bool(chosen_mask and rejected_mask),
            )
        )

    input_dfs = [
        documents(
            spark,
            [(n, *turn) for n, turns in enumerate(side) for turn in turns],
            TURNS_SCHEMA,
        )
        for side in zip(*pairs)
    ]
    assert (
        format_preferences(*input_dfs, TEMPLATE, turns_per_part)
        .orderBy("conv_id")
        .collect()
        == expected
    )

    texts, masks = defaultdict(str), defaultdict(list)
    for row in (
        preference_turns(*input_dfs, TEMPLATE, turns_per_part).orderBy("turn").collect()
    ):
        masks[row[:2]] += [
            tuple(len(texts[row[:2]]) + offset for offset in span) for span in row.mask
        ]
        texts[row[:2]] += row.rendered
    for conv_id, _, *fields, _ in expected:
        keys = [(conv_id, segment) for segment in ("prompt", "chosen", "rejected")]
        assert [*(texts[key] for key in keys), *(masks[key] for key in keys)] == [
            *fields[:3],
            [],
            *fields[3:],
        ]


def test_default_template_loss_mask_covers_response_and_end_token(spark):
    chosen, rejected = (
        documents(spark, [(1, 0, "user", "q"), (1, 1, "assistant", a)], TURNS_SCHEMA)
        for a in "ab"
    )
    [(prompt, completion, mask)] = rows(
        format_preferences(chosen, rejected), "prompt", "chosen", "chosen_mask"
    )
    assert prompt == "<|im_start|>user\nq<|im_end|>\n"
    assert extract_span_texts(completion, mask) == ["a<|im_end|>"]


def test_empty_tables(spark):
    assert (
        format_preferences(
            documents(spark, [], TURNS_SCHEMA), documents(spark, [], TURNS_SCHEMA)
        ).count()
        == 0
    )
