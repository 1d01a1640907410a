"""Measure code rework per issue and identify fault-inducing commits.

Both operators take the result of :meth:`codestrata.operators.line_history.LineHistory.replaced`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codestrata.frames import lookup_join
from codestrata.functions.times import to_local_timestamp
from codestrata.schemas import COMMIT_KEY, ISSUE_KEY, LINK_KEY, PROJECT_KEY

_SECONDS_PER_DAY = 86_400


def find_fault_inducing_commits(
    replaced_lines: DataFrame, fix_links: DataFrame, commits: DataFrame
) -> DataFrame:
    """Return one row per fix link and ``inducing_commit`` whose code it replaced (SZZ; Sliwerski et al., 2005).

    ``fix_links`` must include the issue's ``creation_date``, which is interpreted as UTC. A commit made after that date
    cannot have caused the reported fault, so ``before_report`` is false for it; the flag is null if a date is missing.
    Lines of unknown origin are not attributed to any commit.
    """
    attributed_lines = _join_commit_metadata(
        replaced_lines.where("origin_hash IS NOT NULL"), commits
    )
    return lookup_join(attributed_lines, fix_links, COMMIT_KEY).select(
        *LINK_KEY,
        F.col("origin_hash").alias("inducing_commit"),
        "n_lines",
        "n_files",
        F.expr(f"age / {_SECONDS_PER_DAY} AS days_latent"),
        (to_local_timestamp("origin_date") <= F.col("creation_date")).alias(
            "before_report"
        ),
    )


def compute_issue_rework(
    replaced_lines: DataFrame, links: DataFrame, commits: DataFrame
) -> DataFrame:
    """Aggregate replaced code per issue: line counts, mean age, and the number of origin commits and authors.

    ``links`` must include the issue's ``time_spent``, which is passed through. ``lines_of_others`` counts lines
    replaced by someone other than their author, where both authors are known. Only lines of known origin have an age.
    """
    linked_lines = lookup_join(
        _join_commit_metadata(replaced_lines, commits), links, COMMIT_KEY
    )
    mean_age_sql = f"sum(double(n_lines) * age) / sum(IF(age IS NULL, NULL, n_lines)) / {_SECONDS_PER_DAY}"
    return linked_lines.groupBy(*ISSUE_KEY, "time_spent").agg(
        F.expr("sum(n_lines) AS lines_replaced"),
        F.expr("sum(IF(origin_hash IS NULL, n_lines, 0)) AS lines_of_unknown_origin"),
        F.expr("sum(IF(origin_author <> author, n_lines, 0)) AS lines_of_others"),
        F.expr("count(DISTINCT origin_hash) AS n_origin_commits"),
        F.expr("count(DISTINCT origin_author) AS n_origin_authors"),
        F.expr(f"{mean_age_sql} AS mean_age_days"),
    )


def _join_commit_metadata(replaced_lines: DataFrame, commits: DataFrame) -> DataFrame:
    """Add ``author``, ``origin_author``, ``origin_date`` and ``age`` (the seconds between the two commits)."""
    commit_metadata = commits.select(*COMMIT_KEY, "author", "committer_date").distinct()
    origin_metadata = commit_metadata.toDF(
        *PROJECT_KEY, "origin_hash", "origin_author", "origin_date"
    )
    joined = lookup_join(
        lookup_join(replaced_lines, commit_metadata, COMMIT_KEY),
        origin_metadata,
        [*PROJECT_KEY, "origin_hash"],
        "left",
    )
    return joined.withColumn(
        "age", F.unix_seconds("committer_date") - F.unix_seconds("origin_date")
    )
