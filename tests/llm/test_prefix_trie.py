"""Compare the conversation trie with a brute-force reference that enumerates every prefix. All data is synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from codestrata.llm.prefix_trie import (
    MEMBERS_PER_ROW,
    build_prefix_trie,
    with_ending_checksums,
    with_last_turns,
)
from codestrata.llm.trie_forest import TURN_DIGEST_BYTES, Forest, Node
from tests.building import make_df, rows
from tests.llm.corpus import documents, settings

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def brute_force_trie(conversations: dict[int, list[tuple]]) -> list[tuple]:
    members = defaultdict(list)
    normalized = {
        id_: tuple((role or "", text or "") for role, text in turns)
        for id_, turns in conversations.items()
    }
    for conv_id, turns in sorted(normalized.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    n_children = {
        node: sum(other[:-1] == node for other in members if other) for node in members
    }

    def build_row(node: tuple) -> tuple:
        subtree = [other for other in members if other[: len(node)] == node]
        ending_ids = ",".join(
            str(conv_id) for conv_id in members[node] if normalized[conv_id] == node
        )
        return (
            members[node][0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(members[node]),
            n_children[node],
            sum(not n_children[other] for other in subtree),
            sum(
                (len(members[other]) - 1) * len(other[-1][1].encode().split())
                for other in subtree
                if other
            ),
            hashlib.sha256(ending_ids.encode()).hexdigest(),
        )

    return sorted(map(build_row, members), key=lambda row: row[:2])


def build_trie(spark, conversations: dict[int, list[tuple]], **options):
    turn_rows = [
        (conv_id, 3 * index if index else None, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    ids_df = make_df(spark, "conv_id bigint", [(conv_id,) for conv_id in conversations])
    return build_prefix_trie(
        documents(spark, [*turn_rows, (None, 0, "user", "no id")], TURNS_SCHEMA),
        ids_df,
        **options,
    )


@pytest.mark.parametrize("n_ranges, fan_in, batch_rows", [(1, 64, 10_000), (9, 2, 7)])
def test_trie_matches_brute_force_regardless_of_partitioning(
    spark, n_ranges, fan_in, batch_rows
):
    rng = random.Random(n_ranges)
    turns = [
        ("user", "hi there"),
        ("assistant", "hi there"),
        ("user", "a b\x0bc\n d"),
        (None, None),
        ("", ""),
    ]
    conversations = {
        id_: rng.choices(turns, k=rng.randint(0, 6))
        for id_ in rng.sample(range(-50, 5000), 300)
    }
    conversations |= {
        6000: [turns[0]] * 150,
        6001: [turns[0]] * 149 + [("us", "erhi there")],
    }
    conversations |= dict.fromkeys((6002, 6003), [("user", "long " * 200_000)])
    conf = {
        "spark.sql.shuffle.partitions": n_ranges,
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
    }
    with settings(spark, conf):
        assert rows(
            with_ending_checksums(build_trie(spark, conversations, fan_in=fan_in))
        ) == brute_force_trie(conversations)


def test_large_groups_of_duplicate_conversations_are_split_across_rows(spark):
    shared_prefix = [("system", "be brief"), ("user", "why")]
    conversations = {
        id_: shared_prefix + [("assistant", str(id_))] * (id_ % 100 == 0)
        for id_ in range(6000)
    }
    trie = build_trie(spark, conversations)
    assert rows(with_ending_checksums(trie)) == brute_force_trie(conversations)
    assert max(len(members) for *_, members in rows(trie.endings)) <= MEMBERS_PER_ROW


def test_tied_turns_sort_deterministically_and_duplicate_rows_are_kept(spark):
    turns = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 7, "user", "b"),
        (2, 7, "user", "a"),
    ]
    turns += [(2, 8, "user", "c")] * 2
    actual = rows(
        build_prefix_trie(documents(spark, turns, TURNS_SCHEMA)).nodes,
        "conv_id",
        "depth",
        "n_convs",
    )
    assert actual == [(1, 0, 2), (1, 1, 2), (1, 2, 2), (2, 3, 1), (2, 4, 1)]


@pytest.mark.parametrize("conversations", [{}, {4: []}, {4: [("user", "alone")]}])
def test_empty_and_single_turn_inputs(spark, conversations):
    assert rows(
        with_ending_checksums(build_trie(spark, conversations))
    ) == brute_force_trie(conversations)


def test_nodes_with_last_turns_reconstruct_every_conversation(spark):
    rng = random.Random(0)
    choices = [
        ("user", "hi"),
        ("assistant", "hi"),
        (None, None),
        ("", ""),
        ("user", "long " * 20_000),
    ]
    conversations = {
        conv_id: rng.choices(choices, k=rng.randint(1, 4)) for conv_id in range(60)
    }
    turn_rows = [
        (id_, index or None, *turn)
        for id_, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    tied_rows = [
        (id_, 1, "user", text)
        for id_, texts in ((100, "aabc"), (101, "caba"))
        for text in texts
    ]
    turns_df = documents(
        spark, [*turn_rows, *tied_rows, (None, 0, "user", "no id")], TURNS_SCHEMA
    )
    trie = build_prefix_trie(turns_df)
    node_rows = rows(
        with_last_turns(trie.nodes, turns_df),
        "conv_id",
        "depth",
        "parent_conv_id",
        "role",
        "text",
    )
    nodes = {row[:2]: row[2:] for row in node_rows}

    def rebuild_turns(conv_id: int, depth: int) -> list[tuple]:
        parent, *turn = nodes[conv_id, depth]
        return [*rebuild_turns(parent, depth - 1), tuple(turn)] if depth else []

    rebuilt = {
        member: rebuild_turns(*node)
        for *node, members in rows(trie.endings)
        for member in members
    }
    assert rebuilt.pop(100) == rebuilt[101] and sorted(
        text for _, text in rebuilt.pop(101)
    ) == list("aabc")
    assert rebuilt == {
        id_: [(role or "", text or "") for role, text in turns]
        for id_, turns in conversations.items()
    }
    assert len(node_rows) == len(nodes) < len(turn_rows) and nodes[0, 0] == (
        None,
        None,
        None,
    )


def test_range_partition_leaves_only_boundary_nodes_open():
    paths = [
        b"".join(digit.encode() * TURN_DIGEST_BYTES for digit in f"{number:03}")
        for number in range(1000)
    ]
    nodes = [Node(path, [1, 1, 1], 3, conv_id, 1) for conv_id, path in enumerate(paths)]
    nodes[0].is_bound = nodes[-1].is_bound = True
    forest = Forest(nodes)
    assert len(forest.open_nodes) == 7
    assert sum(node.n_convs for node in forest.open_nodes) == 1000
