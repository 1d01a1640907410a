"""Line-level blame, computed from full file contents without replaying history sequentially.

1. Every revision on the main branch, a *step*, is reduced to its line hashes before any shuffle.
2. Its *parent* is the latest earlier step that wrote a file at its old path.
3. Aligning the hashes either attributes each line to the step or maps it to a line of the parent.
4. Steps then inherit origins from their parents, grandparents and so on at doubling distances (pointer jumping). A
   file with a million revisions needs twenty joins, and no task ever holds more than two of its revisions in one row.

A step's ``origins`` array has one entry per line: the step that wrote it, null if that is unknown, or otherwise the
bitwise complement of the line's index in the text of the step's ``ancestor``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codestrata.frames import compute_once, lookup_join
from codestrata.functions import java
from codestrata.operators.diffs import map_lines_to_old, trimmed_line_hashes
from codestrata.operators.running import max_before
from codestrata.runtime import iterate_until_converged, materialize
from codestrata.schemas import CHANGE_KEY, COMMIT_KEY, PROJECT_KEY

COMMITS_PER_BLOCK = 4096

_PATH_KEY = [*PROJECT_KEY, "path"]
# Event order within a commit: all files are read, then old paths are vacated, then new paths are written.
_READ, _VACATED, _WRITTEN = range(3)
_UNRESOLVED_ANCESTOR_SQL = "IF(array_min(origins) < 0, ancestor, NULL) AS ancestor"


class LineHistory:
    """Tracks the origin of every line of every main-branch revision, ordered by ``commit_seq`` and commit hash.

    ``revisions`` must have one row per change; ``commits`` may contain duplicates. Leading and trailing whitespace is
    ignored, so a line is not attributed to a commit that only changes its indentation or line ending. Renames are
    followed, and a reused path starts a new history. A line that predates the first known revision, or that was added
    by a change missing from ``revisions``, has no known origin; the surrounding lines keep theirs.
    """

    def __init__(
        self,
        revisions: DataFrame,
        commits: DataFrame,
        commits_per_block: int = COMMITS_PER_BLOCK,
    ):
        self._revisions = revisions
        main_commits = (
            commits.where("in_main_branch").select(*COMMIT_KEY, "commit_seq").distinct()
        )
        hashed_revisions = revisions.select(
            *CHANGE_KEY,
            "old_path",
            "new_path",
            _side_line_hashes("old", "before"),
            _side_line_hashes("new", "after"),
        )
        self._steps = materialize(
            lookup_join(hashed_revisions, main_commits, COMMIT_KEY).withColumn(
                "step", F.monotonically_increasing_id()
            )
        )
        self._aligned = materialize(_aligned(self._steps, commits_per_block))
        self._origins = iterate_until_converged(
            self._aligned.selectExpr("step", _UNRESOLVED_ANCESTOR_SQL, "origins"),
            _leap,
            "ancestor IS NOT NULL",
        )

    def current(self) -> DataFrame:
        """Return each existing file's maximal line ranges, ``first_line`` to ``last_line``, with one ``commit_hash``."""
        latest_steps = (
            _build_path_events(self._steps)
            .groupBy(*_PATH_KEY)
            .agg(F.expr("max(event).step AS step"))
            .dropna(subset="step")
        )
        file_origins = latest_steps.join(self._origins.hint("merge"), "step")
        range_starts_sql = "array_compact(transform(origins, (own, i) -> IF(i > 0 AND own <=> get(origins, i - 1), NULL, i)))"
        range_sql = "struct(start + 1, coalesce(get(starts, i + 1), size(origins)), origins[start])"
        line_ranges = compute_once(
            file_origins, "starts", F.expr(range_starts_sql)
        ).selectExpr(
            *_PATH_KEY,
            f"inline(transform(starts, (start, i) -> {range_sql})) AS (first_line, last_line, origin)",
        )
        return self._named(line_ranges, "commit_hash")

    def replaced(self) -> DataFrame:
        """Count removed or rewritten code lines (``n_lines``) and their ``n_files`` per commit and ``origin_hash``.

        Lines without a Java token, that is blank lines and comments, are excluded.
        """
        code_lines = self._revisions.select(
            *CHANGE_KEY, _code_line_indices("text_before").alias("code_lines")
        )
        ancestor_origins = self._origins.selectExpr(
            "step AS ancestor", "origins AS inherited"
        )
        removals = self._aligned.where("size(removed) > 0").join(
            code_lines.hint("merge"), CHANGE_KEY
        )
        origins_sql = "transform(array_intersect(removed, code_lines), line -> inherited[bridge[line]])"
        per_file = (
            lookup_join(removals, ancestor_origins.hint("merge"), ["ancestor"], "left")
            .selectExpr(*CHANGE_KEY, f"explode({origins_sql}) AS origin")
            .groupBy(*CHANGE_KEY, "origin")
            .agg(F.expr("count(*) AS n_lines"))
        )
        per_commit = self._named(per_file, "origin_hash").groupBy(
            *COMMIT_KEY, "origin_hash"
        )
        return per_commit.agg(
            F.expr("sum(n_lines) AS n_lines"),
            F.expr("count(DISTINCT file_no) AS n_files"),
        )

    def _named(self, df: DataFrame, name: str) -> DataFrame:
        commit_hashes = self._steps.selectExpr(
            "step AS origin", f"commit_hash AS {name}"
        )
        return lookup_join(df, commit_hashes, ["origin"], "left").drop("origin")


def _side_line_hashes(side: str, text_suffix: str) -> Column:
    return trimmed_line_hashes(
        F.expr(f"IF({side}_path IS NULL, NULL, text_{text_suffix})")
    ).alias(side)


def _code_line_indices(text: str) -> Column:
    """Return the 0-based indices of the lines that contain a token."""
    line_numbers = F.array_distinct(
        F.slice(java.token_line_numbers(text), 1, F.array_size(java.tokens(text)))
    )
    return F.transform(line_numbers, lambda line: line - 1)


def _build_path_events(steps: DataFrame) -> DataFrame:
    """Return one row per ``path`` and ``event``. Events sort in history order; only vacate events have a null step."""
    phases_sql = f"old_path, {_READ}, step, old_path, {_VACATED}, NULL, new_path, {_WRITTEN}, step"
    unpivoted = steps.selectExpr(
        *CHANGE_KEY, "commit_seq", f"stack(3, {phases_sql}) AS (path, phase, step)"
    )
    event_sql = "struct(commit_seq, commit_hash, phase, file_no, step) AS event"
    return unpivoted.where("path IS NOT NULL").selectExpr(*_PATH_KEY, event_sql)


def _aligned(steps: DataFrame, commits_per_block: int) -> DataFrame:
    """Return each step with its parent as ``ancestor``, its initial ``origins``, and its ``removed`` line indices.

    ``bridge`` maps each line of the step's old text to its index in the parent's new text, or to null.
    """
    events = _build_path_events(steps).withColumn(
        "in_force", F.expr(f"IF(event.phase = {_READ}, NULL, event)")
    )
    block = F.expr(f"event.commit_seq div {commits_per_block:d}")
    parents = (
        max_before(events, "in_force", _PATH_KEY, block, ["event"])
        .where(f"event.phase = {_READ}")
        .selectExpr("event.step", "max_before.step AS ancestor")
        .join(
            steps.selectExpr("step AS ancestor", "new AS left_by_parent").hint("merge"),
            "ancestor",
        )
    )
    line_mappings = {
        "bridge": map_lines_to_old("left_by_parent", "old"),
        "kept": map_lines_to_old("old", "new"),
    }
    return (
        steps.join(parents.hint("merge"), "step", "left")
        .withColumns(line_mappings)
        .selectExpr(
            *CHANGE_KEY,
            "step",
            "ancestor",
            "bridge",
            "transform(kept, line -> IF(line IS NULL, step, ~bridge[line])) AS origins",
            "array_except(transform(bridge, (_, line) -> line), kept) AS removed",
        )
    )


def _leap(state: DataFrame) -> DataFrame:
    ancestors = state.selectExpr(
        "step AS ancestor", "ancestor AS beyond", "origins AS inherited"
    )
    origins_sql = "transform(origins, origin -> IF(origin < 0, inherited[int(~origin)], origin)) AS origins"
    updated_steps = state.join(ancestors.hint("merge"), "ancestor").selectExpr(
        "step", "beyond AS ancestor", origins_sql
    )
    return state.where("ancestor IS NULL").union(
        updated_steps.selectExpr("step", _UNRESOLVED_ANCESTOR_SQL, "origins")
    )
