"""Check diffs against a dynamic-programming LCS and renames against brute force. All files are synthetic."""

import random
import re
from itertools import product

import pyarrow.parquet as pq
import pytest

from codestrata.functions import subsequence
from codestrata.operators import diffs, matching, snapshots
from codestrata.operators.matching import MatchingLimits
from codestrata.operators.renames import detect_renamed_files
from codestrata.plans import revisions as jobs
from codestrata.schemas import EXPORT_SCHEMAS
from codestrata.sources import records
from codestrata.sources.warehouse import Warehouse
from tests.building import make_df, make_revision, rows, write_exports
from tests.plain_java import group_by_commit


def make_revisions_df(spark, revisions):
    return records.deduplicate_revisions(
        make_df(spark, EXPORT_SCHEMAS["file_revisions"], revisions)
    )


def split_lines(text: str | None) -> list[str]:
    return re.findall(r"[^\n]*\n|[^\n]+", text or "")


def lcs_length(old: list, new: list) -> int:
    row = [0] * (len(new) + 1)
    for old_line in old:
        prev_row, row = row, [0]
        for i, new_line in enumerate(new):
            row.append(
                prev_row[i] + 1
                if old_line == new_line
                else max(row[-1], prev_row[i + 1])
            )
    return row[-1]


def apply_diff(before: str | None, diff: str) -> tuple[str, int, int]:
    """Validate and apply a unified diff, returning (patched text, lines added, lines removed)."""
    old = split_lines(before)
    new = []
    cursor = 0
    signs = ""
    preamble, *hunk_parts = re.split(r"(?m)^@@ -(\d+),(\d+) \+(\d+),(\d+) @@\n", diff)
    assert preamble == ""
    for *header, body in zip(*[iter(hunk_parts)] * 5):
        old_start, n_old, new_start, n_new = map(int, header)
        hunk_lines = re.findall(
            r"([ +-])([^\n]*\n)(\\ No newline at end of file\n)?", body
        )
        assert "".join(map("".join, hunk_lines)) == body
        left, right = (
            [
                text[:-1] if no_eol else text
                for sign, text, no_eol in hunk_lines
                if sign != excluded
            ]
            for excluded in "+-"
        )
        start = old_start - (n_old > 0)
        hunk_signs = "".join(sign for sign, *_ in hunk_lines)
        new += old[cursor:start]
        assert start > cursor or not signs
        assert (old[start : start + n_old], len(right), len(new)) == (
            left,
            n_new,
            new_start - (n_new > 0),
        )
        leading_context, middle, trailing_context = re.fullmatch(
            r"( *)(\S|\S.*\S)( *)", hunk_signs
        ).groups()
        assert len(leading_context) == 3 or len(leading_context) < 3 and start == 0
        assert (
            len(trailing_context) == 3
            or len(trailing_context) < 3
            and start + n_old == len(old)
        )
        assert " " * 7 not in middle
        new = new + right
        cursor = start + n_old
        signs = signs + hunk_signs
    return "".join(new + old[cursor:]), signs.count("+"), signs.count("-")


@pytest.mark.parametrize("matches_per_line", [subsequence.MATCHES_PER_LINE, 1])
def test_edits_preserve_a_longest_common_subsequence(monkeypatch, matches_per_line):
    monkeypatch.setattr(subsequence, "MATCHES_PER_LINE", matches_per_line)
    rng = random.Random(0)
    for _ in range(1500):
        old, new = (
            rng.choices(range(rng.choice([2, 4, 40])), k=rng.randint(0, 50))
            for _ in range(2)
        )
        edits, patched = subsequence.edits(old, new), list(old)
        for old_start, old_stop, new_start, new_stop in reversed(edits):
            patched[old_start:old_stop] = new[new_start:new_stop]
        assert patched == new
        assert sum(stop - start for start, stop, _, _ in edits) == len(
            old
        ) - lcs_length(old, new)


def test_diffs_apply_and_are_minimal(spark):
    rng = random.Random(1)
    alphabet = [
        "}\n",
        "}\r\n",
        "\n",
        "++ a\n",
        "-- b\n",
        "@@ -1,1 +1,1 @@\n",
        "\\ é\0\n",
    ]
    alphabet += [f"{i}\n" for i in range(9)]
    text_pairs = [*product([None, "", "\n", "a", "a\n", "a\r\n", "a\nb"], repeat=2)]
    for _ in range(300):
        old = rng.choices(alphabet, k=rng.randint(0, 60))
        new = [
            (
                line
                if rng.random() < 0.88
                else "".join(rng.choices(alphabet, k=rng.randint(0, 2)))
            )
            for line in old
        ]
        text_pairs.append(
            tuple("".join(side) + rng.choice(["", "", "end"]) for side in (old, new))
        )
    revisions = [
        make_revision("c", file_no, "A.txt", "A.txt", *pair)
        for file_no, pair in enumerate(text_pairs)
    ]
    actual = rows(
        diffs.derive_changes(make_revisions_df(spark, revisions)),
        "file_no",
        "diff",
        "lines_added",
        "lines_removed",
    )
    for (before, after), (_, diff, *counts) in zip(text_pairs, actual, strict=True):
        n_common = lcs_length(split_lines(before), split_lines(after))
        assert counts == [
            len(split_lines(after)) - n_common,
            len(split_lines(before)) - n_common,
        ]
        assert apply_diff(before, diff) == (after or "", *counts)


def test_diff_of_large_file_with_few_distinct_lines(spark):
    old = random.Random(2).choices(["{\n", "}\n", "\n"], k=30_000)
    new = [line for i, line in enumerate(old) if i % 100]
    revisions = [
        make_revision(
            "c", 0, "A.txt", "A.txt", "".join(old), "first\n" + "".join(new) + "last\n"
        )
    ]
    [(diff,)] = rows(diffs.derive_changes(make_revisions_df(spark, revisions)), "diff")
    assert apply_diff(revisions[0]["text_before"], diff) == (
        revisions[0]["text_after"],
        2,
        300,
    )


def test_sample_changes_apply_and_match_file_metrics(spark, small_dir):
    revisions_df = records.deduplicate_revisions(
        spark.read.parquet(f"{small_dir}/file_revisions.parquet")
    )
    join_keys = ["project_name", "commit_hash", "file_no"]
    changes_df = jobs.derive_commit_changes(spark, small_dir).join(
        revisions_df.select(*join_keys, "text_before", "text_after"), join_keys
    )
    actual = rows(
        changes_df, "text_before", "diff", "text_after", "lines_added", "lines_removed"
    )
    assert len(actual) == revisions_df.count() > 500
    assert all(
        apply_diff(before, diff) == (after or "", *counts)
        for before, diff, after, *counts in actual
    )
    files_df = revisions_df.selectExpr(
        "project_name",
        "commit_hash AS version",
        "new_path AS path",
        "text_after AS content",
    )
    expected_metrics = rows(
        snapshots.file_metrics(files_df),
        "path",
        "nloc",
        "ccn",
        "token_count",
        "methods",
    )
    assert (
        rows(
            changes_df.select(
                "new_path", "n_loc", "complexity", "token_count", "methods"
            ).dropna()
        )
        == expected_metrics
    )


@pytest.mark.parametrize("as_history", [False, True])
def test_change_types_and_reruns(spark, tmp_path, warehouse_dir, as_history):
    code = "class A { void f() { if (x) { } } }"
    first_batch = [
        *[make_revision("c", 0, "", "a\\A.JAVA", None, code)] * 2,
        make_revision("c", 1, "B.java", None, code, None),
        make_revision("c", 2, "a\\C.txt", "a/C.txt", code, code),
        make_revision("c", 3, "D.java", "E.java", code, None),
        make_revision("gone", 0, "A.java", "A.java", "", "", project="cd"),
    ]
    for name, revisions in {
        "first": first_batch,
        "second": [make_revision("new", 0, None, None, "", "", project="cd")],
    }.items():
        source_dir = write_exports(tmp_path / name, file_revisions=revisions)
        stored_df = jobs.derive_commit_changes(
            spark, source_dir, warehouse_dir, as_history=as_history
        )
    assert rows(
        stored_df,
        "commit_hash",
        "file_no",
        "old_path",
        "change_type",
        "complexity",
        "methods",
    ) == [
        ("c", 0, None, "ModificationType.ADD", 2, ["f"]),
        ("c", 1, "B.java", "ModificationType.DELETE", None, []),
        ("c", 2, "a/C.txt", "ModificationType.MODIFY", None, []),
        ("c", 3, "D.java", "ModificationType.RENAME", 0, []),
        ("new", 0, None, "ModificationType.ADD", None, []),
    ]
    assert (
        Warehouse(spark, warehouse_dir)["git_commits_changes"].count() == 5 * as_history
    )


def brute_force_renames(revisions: list[dict]) -> list[tuple]:
    def get_candidates(
        files: list[dict], path_col: str, other_path_col: str, text_col: str
    ) -> dict:
        paths = (
            [
                (row[name] or "").replace("\\", "/")
                for name in (path_col, other_path_col)
            ]
            for row in files
        )
        return {
            (path, row["file_no"]): {
                line.strip(" \t\r") for line in (row[text_col] or "").split("\n")
            }
            - {""}
            for row, (path, other_path) in zip(files, paths)
            if path and path != other_path
        }

    renames = []
    for commit, files in group_by_commit(revisions).items():
        removed = get_candidates(files, "old_path", "new_path", "text_before")
        added = get_candidates(files, "new_path", "old_path", "text_after")
        scores = {
            (a, b): len(removed[a] & added[b]) / max(len(removed[a]), len(added[b]), 1)
            for a, b in product(removed, added)
        }
        for a, b in sorted(scores, key=lambda pair: (-scores[pair], *zip(*pair))):
            if scores[a, b] >= 0.5 and a in removed and b in added:
                renames.append((*commit, *a[::-1], *b[::-1], scores[a, b]))
                del removed[a], added[b]
        renames += [(*commit, *a[::-1], None, None, None) for a in removed]
    return sorted(renames, key=lambda row: row[:3])


@pytest.mark.parametrize(
    "effort",
    [MatchingLimits(), MatchingLimits(large_group=20, rare_element=4, one_task=5)],
)
def test_renames_match_brute_force(spark, small_dir, effort):
    rng = random.Random(3)

    def random_text(n_distinct: int) -> str | None:
        lines = [
            rng.choice(["", " ", "\t"]) + str(rng.randrange(n_distinct))
            for _ in range(rng.randint(0, 6))
        ]
        return (
            rng.choice(["\n", "\r\n\n"]).join(
                lines + [f"own {rng.random()}"] * rng.randint(0, 1)
            )
            or None
        )

    paths = [None, None, "", "a\\A", "a/A", "é", "𝒳", "￿", *"ABCDEFG"]
    revisions = [
        make_revision(
            f"c{i}",
            file_no,
            rng.choice(paths),
            rng.choice(paths),
            random_text(n_distinct),
            random_text(n_distinct),
        )
        for i, n_distinct in enumerate([2, 3, 5, 12, 40] * 8)
        for file_no in range(rng.randint(1, 40))
    ]
    revisions += (
        revisions[:9] + pq.read_table(f"{small_dir}/file_revisions.parquet").to_pylist()
    )
    assert rows(
        detect_renamed_files(make_revisions_df(spark, revisions), effort=effort)
    ) == brute_force_renames(revisions)


def test_bulk_commit_of_similar_files_avoids_all_pairs_comparison(spark, monkeypatch):
    header = "".join(f"licence line {i}\n" for i in range(20))
    n_files = 1500
    revisions = [
        make_revision(
            commit,
            i,
            f"a/{i:04}",
            f"b/{i:04}",
            *(header + template.format(i) for template in templates),
        )
        for commit, *templates in [
            ("own lines stay", "class C{}", "class C{}\n}}"),
            ("none stay", "in a{}", "in b{}"),
        ]
        for i in range(n_files)
    ]
    pair_counts = []

    def record_pair_count(func):
        def wrapper(*args):
            pairs_df = func(*args)
            pair_counts.append(pairs_df.count())
            return pairs_df

        return wrapper

    for name in ("_similar", "_candidates"):
        monkeypatch.setattr(matching, name, record_pair_count(getattr(matching, name)))
    actual = rows(
        detect_renamed_files(make_revisions_df(spark, revisions)),
        "old_file_no",
        "new_file_no",
    )
    assert actual == [(i, i) for i in range(n_files) for _ in range(2)]
    assert pair_counts and max(pair_counts) <= n_files


def test_find_renames_merges_deletion_and_similar_addition(spark, tmp_path):
    revisions = [
        *[make_revision("c", 0, "a\\A.txt", None, "1\n2\n3\n", None)] * 2,
        make_revision("c", 1, None, "b/A.txt", None, "1\n2\n3\n4\n"),
        make_revision("c", 2, None, "b/Copy.txt", None, "1\n2\n5\n"),
        make_revision("c", 3, "Gone.txt", None, "6\n", None),
        make_revision("c", 4, "Kept.txt", "Kept.txt", "7\n", "6\n"),
        make_revision("d", 0, None, "Later.txt", None, "6\n"),
    ]
    changes_df = jobs.derive_commit_changes(
        spark, write_exports(tmp_path, file_revisions=revisions), find_renames=True
    )
    assert rows(
        changes_df,
        "commit_hash",
        "file_no",
        "old_path",
        "change_type",
        "lines_added",
        "lines_removed",
    ) == [
        ("c", 1, "a/A.txt", "ModificationType.RENAME", 1, 0),
        ("c", 2, None, "ModificationType.ADD", 3, 0),
        ("c", 3, "Gone.txt", "ModificationType.DELETE", 0, 1),
        ("c", 4, "Kept.txt", "ModificationType.MODIFY", 1, 1),
        ("d", 0, None, "ModificationType.ADD", 1, 0),
    ]
