"""The approximate jobs stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from codestrata.operators import activity, statistics
from codestrata.plans import history, quality
from tests.building import rows
from tests.comparing import run_reference_sql


def test_quantile_estimates_are_observed_values_within_rank_error(spark, small_dir):
    metrics = run_reference_sql("load_static_metrics", small_dir)
    estimates = rows(quality.approx_metric_quantiles(spark, small_dir))
    assert len(estimates) == 49
    for metric, percentile, n_values, estimate in estimates:
        values = sorted(metrics[metric].to_pylist())
        assert n_values == len(values) and estimate in values
        assert (
            bisect_left(values, estimate) <= (percentile / 100 + 0.005) * n_values + 1
        )
        assert (
            bisect_right(values, estimate) >= (percentile / 100 - 0.005) * n_values - 1
        )


def test_quantile_sketches_merge_across_partitions_and_handle_empty_input(spark):
    values_df = spark.range(300_000, numPartitions=7)
    [(estimate,)] = rows(
        statistics.approximate_quantiles(values_df, ["id"], [95]), "estimate"
    )
    assert abs(estimate - 285_000) <= 1500
    assert statistics.approximate_quantiles(values_df.limit(0), ["id"], [95]).isEmpty()


def test_approx_distinct_counts_are_within_tolerance_at_every_grouping_level(
    spark, small_dir
):
    commits_by_key = {
        (row["project_name"], row["commit_hash"]): row
        for row in run_reference_sql("load_commits", small_dir).to_pylist()
    }
    groups = defaultdict(list)
    for row in run_reference_sql("load_commit_changes", small_dir).to_pylist():
        project = row["project_name"]
        if commit_row := commits_by_key.get((project, row["commit_hash"])):
            year = commit_row["author_date"].year
            for group in [
                ("project_year", project, year),
                ("project", project, 0),
                ("year", "", year),
                ("all", "", 0),
            ]:
                groups[group].append(
                    (
                        (project, row["new_path"] or row["old_path"]),
                        commit_row["author"],
                    )
                )

    actual = {
        row[:3]: row[3:]
        for row in rows(history.approx_distinct_activity(spark, small_dir))
    }
    assert actual.keys() == groups.keys()
    for group, (n_changes, *estimates) in actual.items():
        assert n_changes == len(groups[group])
        for estimate, values in zip(estimates, zip(*groups[group])):
            exact_count = len(set(values) - {None})
            assert abs(estimate - exact_count) <= 0.05 * exact_count + 2


def test_approx_distinct_counts_are_within_tolerance_at_high_cardinality(spark):
    key_exprs = ("'ab' AS project_name", "'h' AS commit_hash")
    commits_df = spark.range(1).selectExpr(
        *key_exprs, "string(NULL) AS author", "timestamp_seconds(0) AS author_date"
    )
    changes_df = spark.range(200_000).selectExpr(
        *key_exprs,
        "id AS file_no",
        "string(id) AS old_path",
        "string(NULL) AS new_path",
    )
    [(year, n_files, n_authors)] = rows(
        activity.estimate_distinct_activity(commits_df, changes_df).where(
            "level = 'year'"
        ),
        "year",
        "n_files",
        "n_authors",
    )
    assert (year, n_authors) == (1970, 0) and abs(n_files - 200_000) <= 10_000
