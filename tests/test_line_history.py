"""Tests for line origins against lines tagged with their commit and a sequential replay. All code is synthetic."""

import random
from collections import Counter
from datetime import datetime
from itertools import count, groupby

import pytest

from codestrata.functions.subsequence import edits
from codestrata.operators import line_history
from codestrata.operators.line_history import LineHistory
from codestrata.plans import revisions as jobs
from codestrata.schemas import COMMIT_KEY, EXPORT_SCHEMAS
from codestrata.sources import records
from codestrata.sources.exports import Exports
from tests.building import (
    commit,
    day,
    make_df,
    issue,
    make_revision,
    rows,
    write_exports,
)
from tests.test_revisions import split_lines, make_revisions_df


def build_line_history(
    spark, revisions: list[dict], commits: list[dict], **options
) -> LineHistory:
    return LineHistory(
        make_revisions_df(spark, revisions),
        make_df(spark, EXPORT_SCHEMAS["commit_records"], commits),
        **options,
    )


def find_line_ranges(origins_by_file: dict[tuple, list]) -> list[tuple]:
    line_ranges = []
    for key, origins in sorted(origins_by_file.items()):
        for origin, group in groupby(enumerate(origins, 1), lambda line: line[1]):
            line_numbers = [line_no for line_no, _ in group]
            line_ranges.append((*key, line_numbers[0], line_numbers[-1], origin))
    return line_ranges


@pytest.mark.parametrize("commits_per_block", [3, 4096])
def test_tagged_lines_are_traced_to_origin_commit(spark, commits_per_block):
    rng = random.Random(commits_per_block)
    line_ids = count()
    tree = {}
    revisions = []
    commits = []
    replaced_counts = Counter()
    for seq in range(-60, 240, 2):
        commits.append(commit(sha := f"c{rng.getrandbits(40)}", seq))
        old_paths = rng.sample("ABCDEF", 3)
        new_paths = rng.sample(old_paths, 3) if rng.random() < 0.3 else old_paths
        old_contents = [tree.pop(path, None) for path in old_paths]
        for file_no, (old_path, new_path, old_lines) in enumerate(
            zip(old_paths, new_paths, old_contents)
        ):
            new_lines = (
                None
                if old_lines and rng.random() < 0.05
                else [line for line in old_lines or () if rng.random() < 0.95]
            )
            if new_lines is not None:
                insert_index = rng.randint(0, len(new_lines))
                new_lines[insert_index:insert_index] = [
                    f"{sha} x{next(line_ids)};\n" for _ in range(rng.randint(0, 3))
                ]
                tree[new_path] = new_lines
            replaced_counts.update(
                (sha, line.split()[0])
                for line in set(old_lines or ()) - set(new_lines or ())
            )
            paths = (
                None if lines is None else path
                for path, lines in ((old_path, old_lines), (new_path, new_lines))
            )
            revisions.append(
                make_revision(
                    sha,
                    file_no,
                    *paths,
                    "".join(old_lines or ()),
                    "".join(new_lines or ()),
                )
            )
    history = build_line_history(
        spark,
        revisions + revisions[:9],
        commits * 2,
        commits_per_block=commits_per_block,
    )
    expected_origins = {
        ("ab", path): [line.split()[0] for line in lines]
        for path, lines in tree.items()
    }
    assert rows(history.current()) == find_line_ranges(expected_origins)
    actual = rows(history.replaced(), "commit_hash", "origin_hash", "n_lines")
    assert actual == sorted(
        (*pair, n_lines) for pair, n_lines in replaced_counts.items()
    )


def test_sample_origins_match_sequential_replay(spark, small_dir):
    def propagate_origins(
        old_lines: list[str], origins: list, text: str | None, origin_hash: str | None
    ) -> tuple[list[str], list]:
        new_lines = [line.strip(" \t\r\n") for line in split_lines(text)]
        origins = list(origins)
        for old_start, old_stop, new_start, new_stop in reversed(
            edits(old_lines, new_lines)
        ):
            origins[old_start:old_stop] = [origin_hash] * (new_stop - new_start)
        return new_lines, origins

    exports, tree = Exports(spark, small_dir), {}
    revisions_df = records.deduplicate_revisions(exports["file_revisions"])
    commits_df = exports["commit_records"]
    main_branch_df = revisions_df.join(
        commits_df.where("in_main_branch").select(*COMMIT_KEY, "commit_seq").distinct(),
        COMMIT_KEY,
    )
    for (_, project, sha), commit_revisions in groupby(
        rows(main_branch_df, "commit_seq", *revisions_df.columns), lambda row: row[:3]
    ):
        cleared_files, updated_files = {}, {}
        for *_, old_path, new_path, before, after in commit_revisions:
            before_state = propagate_origins(
                *tree.get((project, old_path), ([], [])), old_path and before, None
            )
            cleared_files[project, old_path] = [], []
            updated_files[project, new_path] = propagate_origins(
                *before_state, new_path and after, sha
            )
        tree |= cleared_files | updated_files
    expected = find_line_ranges(
        {key: origins for key, (_, origins) in tree.items() if origins}
    )
    assert (
        len(expected) > 500
        and rows(LineHistory(revisions_df, commits_df).current()) == expected
    )


def test_iteration_count_is_logarithmic_in_history_depth(spark, monkeypatch):
    original_leap, leap_calls = line_history._leap, []
    monkeypatch.setattr(
        line_history,
        "_leap",
        lambda state: leap_calls.append(state) or original_leap(state),
    )
    contents = [None, *(f"first\nline {i}\n" for i in range(3000))]
    revisions = [
        make_revision(f"c{seq}", 0, "A" if seq else None, "A", *contents[seq : seq + 2])
        for seq in range(3000)
    ]
    history = build_line_history(
        spark,
        revisions,
        [commit(f"c{seq}", seq) for seq in range(3000)],
        commits_per_block=100,
    )
    assert rows(history.current()) == [
        ("ab", "A", 1, 1, "c0"),
        ("ab", "A", 2, 2, "c2999"),
    ]
    assert len(leap_calls) == 12


@pytest.fixture(scope="module")
def story(tmp_path_factory) -> str:
    """Write exports where a pre-existing file is extended, moved via delete/add, indented, edited outside the export and fixed twice."""
    extended = "old();\nkept();\n/* a\nnote */\n\nfirst();\nsecond();\nthird();\n"
    indented = extended.replace("\n", "\r\n\t").rstrip()
    fixed = "unseen();\nkept();\nfix();\nthird();"
    revisions = [
        make_revision("extend", 0, "A.java", "A.java", "old();\nkept();\n", extended),
        make_revision("move", 0, "A.java", None, extended, None),
        make_revision("move", 1, None, "b\\A.java", None, indented),
        make_revision("branch", 0, "b/A.java", None, indented, None),
        make_revision("unknown", 0, "b/A.java", None, indented, None),
        make_revision(
            "fix", 0, "b/A.java", "b/A.java", "unseen();\n" + indented, fixed
        ),
        make_revision(
            "again", 0, "b/A.java", "b/A.java", fixed, "kept();\nok();\nthird();"
        ),
        make_revision("again", 1, None, "Empty.java", None, None),
    ]
    commits = [
        commit("extend", 1, "AB-2", author="Kim"),
        commit("move", 2, "AB-2", author="Sam"),
        commit("branch", 3, "AB-1", in_main_branch=False),
        commit("fix", 11, "ab-1", author="Sam"),
        commit("again", 15, "AB-1 and AB-3", author="Sam"),
    ]
    reported_bug = issue("AB-1", 600, type="Bug", creation_date=datetime(2020, 1, 9))
    issues = [reported_bug, issue("AB-2", type="Bug"), issue("AB-3")]
    export_dir = tmp_path_factory.mktemp("story")
    return write_exports(
        export_dir,
        file_revisions=revisions,
        commit_records=commits * 2,
        tracker_issues=issues * 2,
    )


def test_origins_are_preserved_across_moves_indentation_and_history_gaps(spark, story):
    assert rows(jobs.line_origins(spark, story)) == [
        ("ab", "b/A.java", 1, 1, None, None, None),
        ("ab", "b/A.java", 2, 2, "again", "Sam", day(15)),
        ("ab", "b/A.java", 3, 3, "extend", "Kim", day(1)),
    ]


def test_fault_inducing_commits_are_origins_of_lines_replaced_by_fix(spark, story):
    assert rows(jobs.fault_inducing_commits(spark, story)) == [
        ("ab", "AB-1", "again", "fix", 1, 1, 4.0, False),
        ("ab", "AB-1", "fix", "extend", 2, 1, 10.0, True),
    ]


def test_rework_is_aggregated_per_issue(spark, story):
    assert rows(jobs.issue_rework(spark, story)) == [
        ("ab", "AB-1", 600, 5, 2, 2, 2, 2, 8.0),
        ("ab", "AB-3", None, 2, 1, 0, 1, 1, 4.0),
    ]
