"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from codestrata.cli import discover_jobs
from codestrata.frames import with_group_aggregates
from codestrata.operators.features import merge_package_features, package_smells
from codestrata.plans.tables import DerivedTables

JOBS_WITHOUT_INTERMEDIATES = """
    assign_source_roots commit_interval_versions commit_next_release discretize_quantile discretize_width
    file_hotspots file_metrics issue_commit_metrics issue_package_metrics issue_refactorings issue_smells issue_times
    package_refactorings refactoring_smell_effect release_summary smell_lifetimes stale_extracts
    time_spent_histogram trim_near_max trim_p95 version_history
""".split()


@pytest.fixture
def plan(spark, tiny_dir, capsys):
    """Yield a function that returns a job's physical plan, with automatic broadcast joins disabled."""

    def explain(name: str, **options) -> str:
        discover_jobs()[name](spark, tiny_dir, **options).explain("formatted")
        return capsys.readouterr().out

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield explain
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("name", JOBS_WITHOUT_INTERMEDIATES)
def test_no_cross_join_forced_broadcast_single_partition_or_python_udf(plan, name):
    assert not re.findall(
        "CartesianProduct|Broadcast|SinglePartition|EvalPython", plan(name)
    )


@pytest.mark.parametrize("name", ["issue_commit_metrics", "release_summary"])
def test_diffs_and_messages_are_never_shuffled(plan, name):
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan(name))
    assert shuffle_inputs and not re.findall(
        r"\b(?:diff|commit_message|details)#", " ".join(shuffle_inputs)
    )


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("issue_packages", "diff"),
        ("file_hotspots", "diff"),
        ("source_roots", "content"),
    ],
)
def test_unused_large_columns_are_pruned(plan, name, column):
    assert not any(
        f"{column}:" in schema for schema in re.findall("ReadSchema: (.*)", plan(name))
    )


def test_file_metrics_needs_no_hash_partitioning(plan):
    assert "hashpartitioning" not in plan("file_metrics")


def test_version_assignment_reuses_commit_ordering_shuffle(
    spark, tiny_dir, plan, capsys
):
    DerivedTables(spark, tiny_dir).git_commit_release.explain("formatted")
    plan_text = capsys.readouterr().out
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan_text)
    assert plan_text.count("commit_records.parquet") == 2
    assert (
        sum("commit_hash#" in columns for columns in shuffle_inputs) == 2
        and len(shuffle_inputs) <= 7
    )


def test_aggregated_smell_counts_join_metrics_without_reshuffling(
    spark, tiny_dir, plan, capsys
):
    tables = DerivedTables(spark, tiny_dir)
    merge_package_features(
        tables.static_metrics, package_smells(tables.designite_smells)
    ).explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert shuffle_inputs and "smell_counts#" not in " ".join(shuffle_inputs)


def test_project_filter_is_pushed_down_to_every_scan(plan):
    plan_text = plan("issue_smells", projects=["ab", "cd"])
    assert (
        plan_text.count("In(project_name, [ab,cd])")
        == plan_text.count("ReadSchema")
        > 0
    )


def test_group_aggregates_use_skew_join_for_hot_key(spark, capsys):
    session = spark.newSession()
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for key, value in skew_conf.items():
        session.conf.set(key, value)
    skewed_df = session.range(30_000, numPartitions=8).selectExpr(
        "id", "nullif(IF(id % 3 = 0, 0, id), -1) AS key"
    )
    counts_df = with_group_aggregates(skewed_df, ["key"], "count(*) AS n")
    assert sum(row.n == 10_000 for row in counts_df.collect()) == 10_000
    counts_df.explain()
    assert "skew=true" in capsys.readouterr().out
