"""Features per issue and per package version, computed from the warehouse tables.

The ``links`` passed in determine which issues are included. A commit linked to several issues counts in full for
each, so commit-level data is aggregated before it is joined to the links.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codestrata.frames import lookup_join
from codestrata.functions.paths import folder
from codestrata.operators.changes import (
    filter_java_changes,
    filter_java_modifications,
    sum_lines_per_commit,
)
from codestrata.operators.columns import (
    COUNT_LISTS,
    count_by_slot,
    weighted_feature_sum,
    fill_null_features,
    label_index,
)
from codestrata.schemas import COMMIT_KEY, ISSUE_KEY, PACKAGE_VERSION_KEY, VERSION_KEY
from codestrata.vocabulary import REFACTORING_TYPES, SMELL_TYPES


def join_links_to_releases(links: DataFrame, releases: DataFrame) -> DataFrame:
    """Add each commit's ``version`` to its links, dropping links whose commit has no release."""
    return links.join(releases.select(*COMMIT_KEY, "version"), COMMIT_KEY)


def compute_java_churn(changes: DataFrame) -> DataFrame:
    """Compute ``lines_added``, ``lines_removed`` and ``n_changes`` over the Java files of each commit."""
    return sum_lines_per_commit(filter_java_changes(changes))


def issue_commit_metrics(released_links: DataFrame, churn: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`compute_java_churn` over the released commits of each issue.

    Churn is the net growth, added minus removed, and ``n_commits`` counts file changes rather than commits.
    """
    return (
        churn.join(released_links, COMMIT_KEY)
        .groupBy(*ISSUE_KEY)
        .agg(
            F.expr("coalesce(sum(lines_added), 0) AS commits_loc_added"),
            F.expr("coalesce(sum(lines_removed), 0) AS commits_loc_removed"),
            F.expr(
                "coalesce(sum(lines_added), 0) - coalesce(sum(lines_removed), 0) AS commits_code_churn"
            ),
            F.expr("sum(n_changes) AS n_commits"),
        )
    )


def issue_packages(
    released_links: DataFrame, changes: DataFrame, is_colocated: bool = False
) -> DataFrame:
    """Return one row per issue, modified Java file and version, with the file's package after the change.

    If the issue's commits moved the file to several paths, the smallest path is used. Changes bucketed by commit
    use a colocated join; otherwise the join can split the skewed partition of a very large commit.
    """
    modifications = filter_java_modifications(changes)
    return (
        (
            modifications.join(released_links, COMMIT_KEY)
            if is_colocated
            else lookup_join(modifications, released_links, COMMIT_KEY)
        )
        .groupBy(*ISSUE_KEY, "old_path", "version", "time_spent")
        .agg(folder(F.min("new_path")).alias("package"))
    )


def sum_over_packages(
    packages: DataFrame,
    package_features: DataFrame,
    smell_types: Sequence[str] = SMELL_TYPES,
) -> DataFrame:
    """Sum every feature of a package version table over the :func:`issue_packages` of each issue.

    A package counts once per modified file, and as zeros if it no longer exists at the version. Files are
    counted first, so a package's features are looked up once per issue.
    """
    file_counts = packages.groupBy(*PACKAGE_VERSION_KEY, "issue_key").agg(
        F.expr("count(*) AS n_touches")
    )
    vocabularies = COUNT_LISTS | {"smell_counts": smell_types}
    sums = (
        weighted_feature_sum(name, "n_touches", vocabularies)
        for name in package_features.columns
        if name not in PACKAGE_VERSION_KEY
    )
    return (
        lookup_join(file_counts, package_features, PACKAGE_VERSION_KEY, "left")
        .groupBy(*ISSUE_KEY)
        .agg(*sums)
    )


def package_smells(
    smells: DataFrame, vocabulary: Sequence[str] = SMELL_TYPES
) -> DataFrame:
    """Compute the ``smell_counts`` of each package version, in vocabulary order."""
    indexed_smells = smells.withColumn("slot", label_index("smell", vocabulary))
    # Group by the same key order as the other package tables, so joining to them needs no extra shuffle.
    counts = indexed_smells.groupBy(*PACKAGE_VERSION_KEY).agg(
        count_by_slot("smell_counts", vocabulary)
    )
    return counts.select(*VERSION_KEY, "package", "smell_counts")


def issue_refactorings(
    links: DataFrame,
    refactorings: DataFrame,
    *issue_columns: str,
    vocabulary: Sequence[str] = REFACTORING_TYPES
) -> DataFrame:
    """Compute the ``refactoring_counts`` of each issue that has refactorings, retaining ``issue_columns``."""
    linked_counts = links.join(
        _count_refactorings_by_slot(refactorings, COMMIT_KEY, vocabulary), COMMIT_KEY
    )
    return linked_counts.groupBy(*ISSUE_KEY, *issue_columns).agg(
        count_by_slot("refactoring_counts", vocabulary, "n")
    )


def package_refactorings(
    released_links: DataFrame,
    refactorings: DataFrame,
    vocabulary: Sequence[str] = REFACTORING_TYPES,
) -> DataFrame:
    """Compute the ``refactoring_counts`` of each package version, counting a refactoring once per linked issue."""
    issue_counts = released_links.groupBy(*COMMIT_KEY, "version").agg(
        F.expr("count(*) AS n_issues")
    )
    package_counts = _count_refactorings_by_slot(
        refactorings.where("package IS NOT NULL"), [*COMMIT_KEY, "package"], vocabulary
    )
    weighted_counts = count_by_slot("refactoring_counts", vocabulary, "n * n_issues")
    return (
        package_counts.join(issue_counts, COMMIT_KEY)
        .groupBy(*PACKAGE_VERSION_KEY)
        .agg(weighted_counts)
    )


def _count_refactorings_by_slot(
    refactorings: DataFrame, key: list[str], vocabulary: Sequence[str]
) -> DataFrame:
    slot = label_index("refactoring_type", vocabulary).alias("slot")
    return refactorings.groupBy(*key, slot).agg(F.expr("count(*) AS n"))


def join_issue_features(issues: DataFrame, *feature_dfs: DataFrame) -> DataFrame:
    """Left join feature tables to ``issues``, filling missing features with zeros and placing array columns last."""
    for feature_df in feature_dfs:
        issues = issues.join(feature_df, ISSUE_KEY, "left")
    return fill_null_features(
        issues.select(*sorted(issues.columns, key=lambda name: name in COUNT_LISTS))
    )


def merge_package_features(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Full outer join feature tables on the package version key, filling missing features with zeros."""
    for other_df in other_dfs:
        df = df.join(other_df, PACKAGE_VERSION_KEY, "full")
    return fill_null_features(df)
