"""Tests for the graph algorithms, using transitive closure as the reference."""

import random
from collections import defaultdict
from unittest import mock

import pytest

from codestrata import runtime
from codestrata.operators import graphs, lineage
from codestrata.schemas import EXPORT_SCHEMAS
from tests.building import make_change, commit, make_df, rows

EDGES_SCHEMA = "graph string, source string, target string"


def sample_graphs() -> dict[str, list[tuple[str, str]]]:
    rng = random.Random(5)
    edges_by_graph = {
        "chain": [(i, i + 1) for i in range(60)],
        "ring": [(i, (i + 1) % 60) for i in range(60)],
        "star": [(0, i) for i in range(60)] + [(i, 0) for i in range(0, 60, 2)],
        "sparse": [(rng.randrange(90), rng.randrange(90)) for _ in range(110)],
        "pairs": [(2 * i, 2 * i + 1) for i in range(40)],
        "small": [(1, 2), (2, 1), (2, 1), (3, 3)],
    }
    return {
        name: [(str(a), str(b)) for a, b in edges]
        for name, edges in edges_by_graph.items()
    }


def transitive_closure(edges) -> dict[str, set[str]]:
    reachable = {node: {node} for edge in edges for node in edge}
    for _ in reachable:
        for source, target in edges:
            reachable[source] |= reachable[target]
    return reachable


def non_singleton_components(components_df) -> set[tuple[str, frozenset]]:
    members = defaultdict(list)
    for graph, node, component in rows(components_df):
        members[graph, component].append(node)
    assert all(
        component_id in nodes and len(set(nodes)) == len(nodes)
        for (_, component_id), nodes in members.items()
    )
    return {
        (graph, frozenset(nodes))
        for (graph, _), nodes in members.items()
        if len(nodes) > 1
    }


@pytest.mark.parametrize(
    "search", [graphs.connected_components, graphs.strong_components]
)
def test_components_match_mutually_reachable_node_sets(spark, search):
    expected = set()
    for name, edges in sample_graphs().items():
        reachable = transitive_closure(
            edges
            if search is graphs.strong_components
            else edges + [(b, a) for a, b in edges]
        )
        components = (
            frozenset(other for other in reachable[node] if node in reachable[other])
            for node in reachable
        )
        expected |= {(name, nodes) for nodes in components if len(nodes) > 1}
    edge_rows = [
        (name, *edge) for name, edges in sample_graphs().items() for edge in edges
    ]
    assert (
        non_singleton_components(
            search(make_df(spark, EDGES_SCHEMA, edge_rows), ["graph"])
        )
        == expected
    )


def test_commits_are_assigned_to_earliest_descendant_release(spark):
    rng = random.Random(6)
    parents = {str(i): [str(i - rng.choice([1, 1, 1, 2]))] for i in range(1, 120)}
    for merge in range(15, 120, 15):
        parents[str(merge)].append(str(merge - rng.randrange(1, 6)))
    parents |= {
        "0": ["unknown", None],
        "loop1": ["loop2"],
        "loop2": ["loop1", "115"],
        "alone": [],
    }
    tagged_shas = ["unknown", "40", "25", "loop1", "90"]

    ancestors = transitive_closure(
        [
            (child, parent)
            for child in parents
            for parent in parents[child]
            if parent in parents
        ]
    )
    expected = {
        sha: min(
            (
                seq
                for seq, tag in enumerate(tagged_shas, 1)
                if sha in ancestors.get(tag, ())
            ),
            default=None,
        )
        for sha in parents
    }
    commits = [
        commit(sha, 0, parents=parent_shas) for sha, parent_shas in parents.items()
    ] * 2 + [commit("40", 0, project="fork")]
    tags_df = make_df(
        spark,
        "project_name string, version string, commit_hash string, version_seq int",
        [("ab", f"v{seq}", tag, seq) for seq, tag in enumerate(tagged_shas, 1)],
    )
    releases_df = lineage.assign_releases_by_ancestry(
        make_df(spark, EXPORT_SCHEMAS["commit_records"], commits), tags_df
    )
    assert rows(releases_df) == [
        ("ab", sha, seq and f"v{seq}", seq) for sha, seq in sorted(expected.items())
    ] + [("fork", "40", None, None)]


@pytest.mark.parametrize("abandoned_branches", [False, True])
def test_deeply_nested_merges_require_few_materializations(spark, abandoned_branches):
    parents = {f"merge{i}": [f"side{i}", f"merge{i - 1}"] for i in range(1000)} | {
        f"side{i}": [] for i in range(1000)
    }
    abandoned = {f"stray{i}": [f"merge{i}"] for i in range(1000) if abandoned_branches}
    commits = [
        commit(sha, 0, parents=parent_shas)
        for sha, parent_shas in (parents | abandoned).items()
    ]
    tags_df = make_df(
        spark,
        "project_name string, version string, commit_hash string, version_seq int",
        [("ab", "early", "merge99", 1), ("ab", "late", "merge999", 2)],
    )
    with mock.patch.object(runtime, "_stored", wraps=runtime._stored) as write_spy:
        releases_df = lineage.assign_releases_by_ancestry(
            make_df(spark, EXPORT_SCHEMAS["commit_records"], commits), tags_df
        )
    assert rows(releases_df.dropna().groupBy("version").count()) == [
        ("early", 200),
        ("late", 1800),
    ]
    assert write_spy.call_count <= 30


def test_file_lineage_links_renamed_paths_in_both_directions(spark):
    path_pairs = [
        (None, "c"),
        ("c", "b"),
        ("a", "b"),
        ("b", "b"),
        ("b", None),
        ("z", "z"),
        (None, None),
    ]
    changes_df = make_df(
        spark,
        EXPORT_SCHEMAS["modified_files"],
        [make_change("h", i, *path_pair) for i, path_pair in enumerate(path_pairs)] * 2,
    )
    assert rows(lineage.compute_file_lineage(changes_df).drop("project_name")) == [
        ("a", "a", 3, 5),
        ("b", "a", 3, 5),
        ("c", "a", 3, 5),
        ("z", "z", 1, 1),
    ]


def test_tangled_issue_groups_do_not_double_count_commits_or_time_spent(spark):
    link_rows = [
        ("B", "1", 10),
        ("C", "1", None),
        ("C", "2", None),
        ("A", "2", 5),
        ("A", "3", 5),
        ("D", "4", None),
    ]
    links_df = make_df(
        spark, "issue_key string, commit_hash string, time_spent bigint", link_rows
    )
    groups_df = lineage.find_tangled_issue_groups(
        links_df.selectExpr("'ab' AS project_name", "*")
    )
    assert rows(groups_df.drop("project_name")) == [
        (key, "A", 3, 3, 15) for key in "ABC"
    ] + [("D", "D", 1, 1, 0)]
