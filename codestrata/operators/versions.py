"""Split commit history into versions and assign commits to them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codestrata.functions.times import to_local_date
from codestrata.schemas import COMMIT_KEY, PROJECT_KEY, VERSION_KEY

_SEQUENCE_NUMBERS_PER_PERIOD = 2**10
_MICROS_PER_PERIOD = 30 * 24 * 3600 * 10**6
_RELEASE = "struct(version_seq, version, author_date) AS release"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def assign_in_history_order(commits: DataFrame, versions: DataFrame) -> DataFrame:
    """Assign each commit to the version in progress at its position in the commit history.

    That is the first version dated at or after every *preceding* commit, so the first commit after a tag still gets
    that tag, and versions are monotonic even when author dates are out of order. Commits beyond the last version are
    dropped, and duplicate commits are removed.

    A period is a bucket of consecutive sequence numbers. Commits are sorted and assigned within their period, so
    only one row per period and per version goes through a window over the whole project.
    """
    bucketed_commits = commits.selectExpr(
        *COMMIT_KEY,
        "commit_seq",
        "author_date",
        f"commit_seq DIV {_SEQUENCE_NUMBERS_PER_PERIOD} AS period",
    )
    # A period starts at the latest date in the preceding periods. A version belongs to the last period started by then.
    period_start = f"max(latest) OVER (PARTITION BY project_name ORDER BY period {_PRECEDING_ROWS_FRAME}) AS opens"
    last_started_period = "max(period) OVER (PARTITION BY project_name ORDER BY coalesce(release.author_date, opens))"
    entries = (
        bucketed_commits.groupBy(*PROJECT_KEY, "period")
        .agg(F.max("author_date").alias("latest"))
        .unionByName(
            versions.selectExpr(*PROJECT_KEY, _RELEASE), allowMissingColumns=True
        )
        .selectExpr("*", period_start)
        .withColumn("period", F.expr(f"coalesce(period, {last_started_period})"))
    )
    period_window = f"PARTITION BY project_name, period ORDER BY commit_seq, commit_hash {_PRECEDING_ROWS_FRAME}"
    running_max_df = bucketed_commits.distinct().withColumn(
        "reached", F.expr(f"max(author_date) OVER ({period_window})")
    )
    return _find_next_version(
        running_max_df,
        "greatest(reached, opens)",
        _build_release_calendar(entries, "max(opens) AS opens"),
    )


def assign_to_next_release(commits: DataFrame, versions: DataFrame) -> DataFrame:
    """Assign each commit to the first version dated at or after its author date. Duplicate commits are removed."""
    period_sql = f"unix_micros(author_date) DIV {_MICROS_PER_PERIOD} AS period"
    bucketed_commits = commits.selectExpr(*COMMIT_KEY, "author_date", period_sql)
    entries = versions.selectExpr(*PROJECT_KEY, period_sql, _RELEASE).unionByName(
        bucketed_commits.select(*PROJECT_KEY, "period").distinct(),
        allowMissingColumns=True,
    )
    return _find_next_version(
        bucketed_commits.distinct(),
        "author_date",
        _build_release_calendar(entries.repartition(*PROJECT_KEY)),
    )


def _build_release_calendar(entries: DataFrame, *agg_exprs: str) -> DataFrame:
    """Return the candidate next versions for each ``period``, along with the SQL aggregates in ``agg_exprs``.

    The candidates are the period's own versions plus the first version from any later period. This turns the as-of
    join into an equi-join with one match per commit, instead of comparing every commit with every version.
    """
    next_release = f"min(array_min(own)) OVER (PARTITION BY project_name ORDER BY period DESC {_PRECEDING_ROWS_FRAME})"
    return (
        entries.groupBy(*PROJECT_KEY, "period")
        .agg(F.expr("collect_list(release) AS own"), *map(F.expr, agg_exprs))
        .selectExpr(
            "* EXCEPT (own)",
            f"sort_array(array_append(own, {next_release})) AS candidates",
        )
    )


def _find_next_version(
    commits: DataFrame, as_of_sql: str, calendar: DataFrame
) -> DataFrame:
    """Select each commit's first candidate version dated at or after ``as_of_sql``. If that is null, any date matches."""
    first_match = f"get(filter(candidates, each -> each.author_date >= coalesce({as_of_sql}, each.author_date)), 0).version"
    return (
        commits.join(calendar, [*PROJECT_KEY, "period"])
        .selectExpr(
            *COMMIT_KEY,
            "author_date AS date",
            f"explode(array({first_match})) AS version",
        )
        .where("version IS NOT NULL")
    )


def build_interval_versions(commits: DataFrame, interval_days: int = 60) -> DataFrame:
    """Build interval-based versions, numbered from ``'1'``, for projects without useful tags.

    The first commit is the first version. Each subsequent version is the first commit whose local date is more than
    ``interval_days`` after the previous version's. Only the first commit of a day can qualify, so the sequential scan
    runs over one entry per calendar day, regardless of how many commits a project has.
    """
    if interval_days < 0:
        raise ValueError(f"the interval must not be negative, got {interval_days}")
    daily_first_commits = (
        commits.withColumn(
            "day", to_local_date("author_date", F.col("author_timezone"))
        )
        .groupBy(*PROJECT_KEY, "day")
        .agg(F.expr("min(struct(commit_seq, commit_hash, author_date, day)) AS opener"))
        .groupBy(*PROJECT_KEY)
        .agg(F.expr("sort_array(collect_list(opener)) AS openers"))
    )
    boundaries_sql = f"""aggregate(openers, slice(openers, 1, 1), (cuts, opener) ->
        IF(datediff(opener.day, element_at(cuts, -1).day) > {interval_days:d}, array_append(cuts, opener), cuts))"""
    return daily_first_commits.selectExpr(
        *PROJECT_KEY, f"posexplode({boundaries_sql}) AS (n_earlier, cut)"
    ).selectExpr(
        *PROJECT_KEY,
        "string(n_earlier + 1) AS version",
        "cut.commit_hash",
        "cut.author_date",
        "string(nullif(n_earlier, 0)) AS previous_version",
        "n_earlier + 1 AS version_seq",
    )


def version_history(versions: DataFrame, releases: DataFrame) -> DataFrame:
    """Return the versions that have commits, ranked both oldest-first and newest-first within each project."""
    versions_with_commits = versions.join(
        releases.select(*VERSION_KEY).distinct(), VERSION_KEY
    )
    project_window = Window.partitionBy(*PROJECT_KEY)
    return versions_with_commits.select(
        *VERSION_KEY,
        F.row_number().over(project_window.orderBy("version_seq")).alias("oldest_rank"),
        F.row_number()
        .over(project_window.orderBy(F.desc("version_seq")))
        .alias("newest_rank"),
    )
