"""Queries that use only the issue table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codestrata.functions.text import issue_number
from codestrata.operators.quantiles import compute_distribution
from codestrata.operators.running import sum_before
from codestrata.schemas import ISSUE_KEY, PROJECT_KEY


def filter_issues_with_logged_time(issues: DataFrame) -> DataFrame:
    """Return the key and ``time_spent`` of issues where it is neither null nor 0, with duplicate rows removed."""
    return issues.where("time_spent <> 0").select(*ISSUE_KEY, "time_spent").distinct()


def with_key_position(issues: DataFrame) -> DataFrame:
    """Add a 1-based ``position`` per project in lexicographic key order, so ``AB-10`` precedes ``AB-2``."""
    key_prefix = F.regexp_extract("issue_key", r"(?s)\A[^-]*-?.{0,4}", 0)
    running_counts = sum_before(
        issues.withColumn("one", F.lit(1)),
        "one",
        PROJECT_KEY,
        key_prefix,
        ["issue_key"],
    )
    return running_counts.selectExpr(*issues.columns, "sum_before + 1 AS position")


def get_latest_issues(issues: DataFrame) -> DataFrame:
    """Return each project's most recently created issue, breaking ties by highest number, then greatest key."""
    return (
        issues.withColumn("issue_number", issue_number("issue_key"))
        .groupBy(*PROJECT_KEY)
        .agg(F.expr("max(struct(creation_date, issue_number, issue_key)) AS latest"))
        .select(
            *PROJECT_KEY,
            "latest.issue_key",
            "latest.issue_number",
            "latest.creation_date",
        )
    )


def compute_time_histogram(issue_times: DataFrame, bin_seconds: int = 600) -> DataFrame:
    """Count each project's issues per ``time_spent`` bin, with the cumulative share up to and including each bin."""
    binned = issue_times.selectExpr(
        *PROJECT_KEY, f"time_spent - pmod(time_spent, {bin_seconds:d}) AS bin_start"
    )
    return compute_distribution(binned, "bin_start", PROJECT_KEY).selectExpr(
        *PROJECT_KEY,
        "value AS bin_start",
        "n AS n_issues",
        "(below + n) / total AS cumulative_share",
    )
