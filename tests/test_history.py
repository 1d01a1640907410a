"""Tests for versions, issue links and file history against hand-computed cases and reference implementations."""

import random
import re
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

from hypothesis import given
from hypothesis import strategies as st

from codestrata.operators import cooccurrence, issues, links, versions
from codestrata.schemas import EXPORT_SCHEMAS
from tests.building import make_change, commit, day, make_df, issue, rows

COMMITS, CHANGES, ISSUES = (
    EXPORT_SCHEMAS[name]
    for name in ("commit_records", "modified_files", "tracker_issues")
)
VERSIONS_SCHEMA = (
    "project_name string, version string, version_seq int, author_date timestamp"
)


def test_first_commit_after_tag_is_assigned_to_that_tag(spark):
    days = [5, 10, 12, 8, 20, 35, 25]
    commits_df = make_df(
        spark,
        COMMITS,
        [commit(str(i), i, author_date=day(d)) for i, d in enumerate(days, 1)],
    )
    tags_df = make_df(
        spark, VERSIONS_SCHEMA, [("ab", f"v{i}", i, day(10 * i)) for i in (1, 2, 3)]
    )
    by_history_order = dict(
        rows(
            versions.assign_in_history_order(commits_df, tags_df),
            "commit_hash",
            "version",
        )
    )
    assert by_history_order == {
        "1": "v1",
        "2": "v1",
        "3": "v1",
        "4": "v2",
        "5": "v2",
        "6": "v2",
    }
    by_date = dict(
        rows(
            versions.assign_to_next_release(commits_df, tags_df),
            "commit_hash",
            "version",
        )
    )
    assert by_date == {"1": "v1", "2": "v1", "3": "v2", "4": "v1", "5": "v2", "7": "v3"}


def random_histories(rng: random.Random) -> dict[str, list[dict]]:
    """Generate histories in traversal order that span 1970, with tied and sparse sequence numbers and out-of-order dates."""
    histories = {}
    for project in map(str, range(40)):
        commit_seqs = sorted(
            rng.randrange(-3, 12) * rng.choice([1, 30_000])
            for _ in range(rng.randrange(1, 40))
        )
        histories[project] = [
            commit(
                f"{i:02}",
                seq,
                project=project,
                author_date=day(-18_500 + 15 * i + rng.randrange(-80, 80) / 2),
                author_timezone=rng.choice([-50_400, 0, 43_200]),
            )
            for i, seq in enumerate(commit_seqs)
        ]
    return histories


def test_version_assignment_matches_sequential_reference(spark):
    rng = random.Random(2)
    histories = random_histories(rng)
    tags = [
        (project, f"v{seq}", seq, day(-18_500 + 60 * seq + rng.randrange(-90, 90)))
        for project in histories
        for seq in range(1, rng.randrange(9))
    ]

    def find_first_version(project, cutoff):
        return [
            version
            for tag_project, version, _, date in tags
            if tag_project == project and (cutoff is None or date >= cutoff)
        ][:1]

    expected_by_order, expected_by_date = [], []
    for project, history in histories.items():
        for i, record in enumerate(history):
            max_prior_date = max(
                (prior["author_date"] for prior in history[:i]), default=None
            )
            row = (project, record["commit_hash"], record["author_date"])
            expected_by_order += [
                (*row, version)
                for version in find_first_version(project, max_prior_date)
            ]
            expected_by_date += [
                (*row, version)
                for version in find_first_version(project, record["author_date"])
            ]

    commits_df = make_df(
        spark,
        COMMITS,
        [record for history in histories.values() for record in history] * 2,
    )
    assert rows(
        versions.assign_in_history_order(
            commits_df, make_df(spark, VERSIONS_SCHEMA, tags)
        )
    ) == sorted(expected_by_order)
    assert rows(
        versions.assign_to_next_release(
            commits_df, make_df(spark, VERSIONS_SCHEMA, tags)
        )
    ) == sorted(expected_by_date)


def test_interval_versions_match_sequential_reference(spark):
    histories = random_histories(random.Random(3))
    histories["ab"] = [
        commit(str(d), i, author_date=day(d))
        for i, d in enumerate([0, 30, 60, 61, 40, 121, 122, 300])
    ]
    expected = []
    for project, history in histories.items():
        version_dates = []
        for record in history:
            local_date = (
                record["author_date"] - timedelta(seconds=record["author_timezone"])
            ).date()
            if not version_dates or (local_date - version_dates[-1]).days > 60:
                version_dates.append(local_date)
                expected.append((project, len(version_dates), record["commit_hash"]))
    commits_df = make_df(
        spark,
        COMMITS,
        [record for history in histories.values() for record in history] * 2,
    )
    actual = rows(
        versions.build_interval_versions(commits_df),
        "project_name",
        "version_seq",
        "commit_hash",
    )
    assert actual == sorted(expected)
    assert [sha for project, _, sha in actual if project == "ab"] == [
        "0",
        "61",
        "122",
        "300",
    ]


def test_issue_keys_match_only_whole_words_within_project(spark):
    matching_messages = [
        "ab-1.2",
        "X-AB-1",
        "AB-2-AB-1",
        "line\nAB-1 AB-1",
        "(Ab-1)",
        "😀AB-1",
    ]
    other_messages = [
        "AB-12",
        "AB-01",
        "XAB-1",
        "AB-1x",
        "AB-1_a",
        "éAB-1",
        "𝒜AB-1",
        "AB-1٣",
        "ß-1",
        "A.B-1",
        "",
        None,
    ]
    commits = [
        commit(repr(message), 1, message)
        for message in matching_messages + other_messages
    ] + [commit("far", 1, "AB-1", "cd")]
    issues_df = make_df(
        spark, ISSUES, [issue("AB-1"), issue("AB-1"), issue("SS-1"), issue("A.B-1")]
    )
    links_df = links.link_issues_to_commits(
        make_df(spark, COMMITS, commits * 2), issues_df
    )
    assert rows(links_df) == sorted(
        ("ab", "AB-1", repr(message)) for message in matching_messages
    )


@given(
    st.lists(
        st.lists(
            st.sampled_from(["a-1", "A", "-", "1", "2", "_", " ", "é"]), max_size=8
        ),
        min_size=80,
    )
)
def test_links_match_brute_force_regex_search(spark, message_fragments):
    keys = ["A-1", "a-1", "A-12", "1-2", "1-1", "_A-1"]
    messages = {
        str(i): "".join(fragments) for i, fragments in enumerate(message_fragments)
    }
    commits_df = make_df(
        spark, COMMITS, [commit(sha, 1, message) for sha, message in messages.items()]
    )
    expected = [
        ("ab", key, sha)
        for key in keys
        for sha in messages
        if re.search(rf"(?i)\b{key}\b", messages[sha])
    ]
    assert rows(
        links.link_issues_to_commits(
            commits_df, make_df(spark, ISSUES, map(issue, keys))
        )
    ) == sorted(expected)


def test_search_is_case_insensitive_and_unicode_aware(spark):
    commits_df = make_df(
        spark,
        COMMITS,
        [
            commit("a", 1, "x\nREFACTORÉ it"),
            commit("b", 2, "érefactor"),
            commit("c", 3),
        ],
    )
    assert rows(links.search_commits(commits_df, r"\brefactor\w*"), "matched_text") == [
        ("REFACTORÉ",)
    ]


def test_positions_follow_code_point_order_across_blocks(spark):
    keys = [f"AB-{n}" for n in range(1, 2500, 7)] + [
        "",
        "AB",
        "AB-",
        "AB+1",
        "A-B-1",
        "ab-1",
        "É-1",
        "AB-\n",
        "😀",
    ]
    positions_df = issues.with_key_position(
        make_df(spark, ISSUES, [issue(key) for key in keys])
    )
    assert [key for _, key in rows(positions_df, "position", "issue_key")] == sorted(
        keys
    )


def test_latest_issue_breaks_ties_by_number_and_puts_nulls_last(spark):
    noon = datetime(2020, 1, 1, 12)
    issue_rows = [
        issue(key, creation_date=noon) for key in ("AB-9", "AB-10", "AB-x")
    ] + [
        issue("AB-99"),
        issue("Z", None, "cd"),
    ]
    assert rows(issues.get_latest_issues(make_df(spark, ISSUES, issue_rows))) == [
        ("ab", "AB-10", 10, noon),
        ("cd", "Z", None, None),
    ]


def edits(spark, paths_by_commit: dict[str, list[str]]):
    changes = [
        make_change(sha, i, path, path)
        for sha, paths in paths_by_commit.items()
        for i, path in enumerate(paths)
    ]
    return make_df(spark, CHANGES, changes)


def test_coupling_matches_brute_force_pair_counts(spark):
    rng = random.Random(4)
    paths = [f"p{i % 3}/F{i}.java" for i in range(300)]
    paths_by_commit = {
        str(i): rng.choices(paths[:25], k=rng.randrange(1, 7)) for i in range(150)
    }
    paths_by_commit |= {f"sweep{i}": rng.sample(paths, 170) for i in range(4)}
    pair_counts = Counter(
        pair
        for files in paths_by_commit.values()
        for pair in combinations(sorted(set(files)), 2)
    )
    file_counts = Counter(
        path for files in paths_by_commit.values() for path in set(files)
    )
    expected = [
        (a, b, n, file_counts[a], file_counts[b], a[:2] != b[:2])
        for (a, b), n in pair_counts.items()
        if n >= 3
    ]
    coupling_df = cooccurrence.compute_change_coupling(edits(spark, paths_by_commit))
    assert rows(coupling_df.drop("project_name", "coupling")) == sorted(expected)


def test_coupling_counts_large_commits_without_enumerating_pairs(spark):
    all_paths = [f"F{i}.java" for i in range(50_000)]
    paths_by_commit = {
        "licence": all_paths,
        "format": all_paths,
        "fix": ["F1.java", "F2.java"],
    }
    assert rows(
        cooccurrence.compute_change_coupling(edits(spark, paths_by_commit))
    ) == [("ab", "F1.java", "F2.java", 3, 3, 3, 1.0, False)]


def test_refactoring_itemsets_must_meet_both_thresholds(spark):
    baskets = (
        [["Move Class", "rename method", "Rename Method", None]] * 4
        + [["A", "B", "C"]] * 3
        + [["D"]] * 28
    )
    refactoring_rows = [
        ("ab", str(i), refactoring_type)
        for i, basket in enumerate(baskets)
        for refactoring_type in basket
    ]
    refactorings_df = make_df(
        spark,
        "project_name string, commit_hash string, refactoring_type string",
        refactoring_rows,
    )
    assert rows(cooccurrence.mine_refactoring_itemsets(refactorings_df, one_in=10)) == [
        ("move_class,rename_method", 2, 4, 4 / 35)
    ]
    assert (
        rows(cooccurrence.mine_refactoring_itemsets(refactorings_df, min_commits=36))
        == []
    )
