"""Development activity aggregated by release, file and year. Duplicate rows are counted once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codestrata.frames import union_all
from codestrata.functions.times import to_local_date
from codestrata.operators.changes import (
    deduplicate_changes,
    filter_java_changes,
    sum_lines_per_commit,
)
from codestrata.schemas import COMMIT_KEY, PROJECT_KEY, VERSION_KEY

# 2^14 registers per HyperLogLog sketch give a standard error below 1%.
_SKETCH_BITS = 14


def release_summary(
    versions_df: DataFrame,
    releases_df: DataFrame,
    commits_df: DataFrame,
    links_df: DataFrame,
    changes_df: DataFrame,
    refactorings_df: DataFrame,
) -> DataFrame:
    """Count the commits, authors, issues, changed lines and refactorings in each version.

    All commit-level facts are unioned and then joined to the releases once, which avoids join fan-out between a
    commit's issues, files and refactorings.
    """
    additive_cols = ["n_commits", "lines_added", "lines_removed", "n_refactorings"]
    sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in additive_cols]
    facts_df = union_all(
        [
            commits_df.selectExpr(*COMMIT_KEY, "author", "1L AS n_commits").distinct(),
            links_df,
            sum_lines_per_commit(changes_df),
            refactorings_df.groupBy(*COMMIT_KEY).agg(
                F.expr("count(*) AS n_refactorings")
            ),
        ]
    )
    totals_df = (
        facts_df.join(releases_df, COMMIT_KEY)
        .groupBy(*VERSION_KEY, "author", "issue_key")
        .agg(*sum_exprs)
        .groupBy(*VERSION_KEY)
        .agg(
            F.expr("count(author) AS n_authors"),
            F.expr("count(issue_key) AS n_issues"),
            *sum_exprs,
        )
    )
    metric_cols = [
        "n_commits",
        "n_authors",
        "n_issues",
        "lines_added",
        "lines_removed",
        "n_refactorings",
    ]
    return (
        versions_df.join(totals_df, VERSION_KEY, "left")
        .select(*VERSION_KEY, "version_seq", *metric_cols)
        .fillna(0, metric_cols)
    )


def file_hotspots(
    commits_df: DataFrame, changes_df: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each project's ``top_n`` Java files, ranked by commit count multiplied by latest complexity."""
    file_scores_df = (
        filter_java_changes(changes_df)
        .groupBy(*COMMIT_KEY, "new_path")
        .agg(F.expr("max_by(complexity, coalesce(file_no, 0)) AS complexity"))
        .join(commits_df.select(*COMMIT_KEY, "commit_seq").distinct(), COMMIT_KEY)
        .groupBy(*PROJECT_KEY, F.expr("new_path AS path"))
        .agg(
            F.expr("count(*) AS n_commits"),
            F.expr(
                "coalesce(max_by(complexity, struct(commit_seq, commit_hash)), 0) AS complexity"
            ),
        )
        .withColumn("score", F.expr("n_commits * complexity"))
    )
    rank = F.row_number().over(
        Window.partitionBy(*PROJECT_KEY).orderBy(F.desc("score"), "path")
    )
    return (
        file_scores_df.withColumn("hotspot_rank", rank)
        .where(f"hotspot_rank <= {top_n:d}")
        .select(
            *PROJECT_KEY, "hotspot_rank", "path", "n_commits", "complexity", "score"
        )
    )


def estimate_distinct_activity(
    commits_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Count changes and approximate distinct files and authors per project and UTC year, with all rollup totals.

    HyperLogLog sketches are built once at the finest grain and merged to compute the totals.
    """

    def build_hash_expr(expr: str, *scope_cols: str) -> str:
        return f"nvl2({expr}, xxhash64({', '.join([*scope_cols, expr])}), NULL)"

    dated_commits_df = commits_df.withColumn(
        "year", F.year(to_local_date("author_date"))
    )
    sketches_df = (
        deduplicate_changes(
            changes_df,
            f"{build_hash_expr('coalesce(new_path, old_path)', *PROJECT_KEY)} AS file",
        )
        .join(
            dated_commits_df.selectExpr(
                *COMMIT_KEY, "year", f"{build_hash_expr('author')} AS author"
            ).distinct(),
            COMMIT_KEY,
        )
        .groupBy(*PROJECT_KEY, "year")
        .agg(
            F.expr("count(*) AS n_changes"),
            F.expr(f"hll_sketch_agg(file, {_SKETCH_BITS}) AS files"),
            F.expr(f"hll_sketch_agg(author, {_SKETCH_BITS}) AS authors"),
        )
    )
    return (
        sketches_df.cube(*PROJECT_KEY, "year")
        .agg(
            F.expr(
                "array('project_year', 'project', 'year', 'all')[grouping_id()] AS level"
            ),
            F.expr("sum(n_changes) AS n_changes"),
            F.expr("hll_sketch_estimate(hll_union_agg(files)) AS n_files"),
            F.expr("hll_sketch_estimate(hll_union_agg(authors)) AS n_authors"),
        )
        .fillna({"project_name": "", "year": 0})
        .select("level", *PROJECT_KEY, "year", "n_changes", "n_files", "n_authors")
    )
