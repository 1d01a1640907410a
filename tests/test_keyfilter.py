"""Tests for the size-bounded Bloom filter."""

import pytest

from codestrata.keyfilter import drop_sparse_duplicates, build_bloom_filter_condition
from codestrata.runtime import materialize, materialize_with_metrics


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    input_df = spark.range(20_000).selectExpr(
        "id", "IF(id % 7 = 0, NULL, string(id)) AS name"
    )
    filtered_df = input_df.where(
        build_bloom_filter_condition(input_df.where("id < 2000"), ["id", "name"])
    )
    assert filtered_df.where("id < 2000").count() == 2000
    assert filtered_df.count() < 2000 + 0.02 * 18_000


def test_undersized_bloom_filter_has_no_false_negatives(spark):
    keys_df = spark.range(5000)
    assert (
        keys_df.where(
            build_bloom_filter_condition(keys_df, ["id"], max_words=3)
        ).count()
        == 5000
    )


def test_empty_bloom_filter_rejects_all_rows(spark):
    assert (
        spark.range(100)
        .where(build_bloom_filter_condition(spark.range(0), ["id"]))
        .count()
        == 0
    )


def executed_plan_nodes(df) -> list:
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    nodes = []
    while stack:
        nodes.append(node := stack.pop())
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        stack += [node.plan()] if node.nodeName().endswith("QueryStage") else children
    return nodes


@pytest.mark.parametrize(
    ("is_stored", "threshold", "n_scans", "n_shuffled"),
    [
        (False, 2**20, 0, range(100, 400)),
        (True, 100, 2, range(100, 400)),
        (True, 2**20, 1, [0]),
    ],
    ids=["not_from_files", "too_many_to_broadcast", "one_scan"],
)
def test_deduplication_avoids_shuffling_unique_rows(
    spark, is_stored, threshold, n_scans, n_shuffled
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    wide_df = session.range(10_100).selectExpr(
        "nullif(id % 10000, 0) AS key", "string(id % 10000) AS diff"
    )
    deduplicated_df = drop_sparse_duplicates(
        materialize(wide_df) if is_stored else wide_df, ["key"]
    )
    assert deduplicated_df.columns == wide_df.columns
    assert sorted(row.key or 0 for row in deduplicated_df.collect()) == list(
        range(10_000)
    )

    nodes = executed_plan_nodes(deduplicated_df)
    exchanges = [node for node in nodes if node.nodeName() == "Exchange"]
    assert (
        sum(node.longMetric("shuffleRecordsWritten").value() for node in exchanges)
        in n_shuffled
    )
    assert (
        sum(
            "Scan parquet" in node.nodeName() and "diff" in node.schemaString()
            for node in nodes
        )
        == n_scans
    )


def test_metrics_are_collected_during_materialization(spark):
    materialized_df, n_rows, max_id = materialize_with_metrics(
        spark.range(7), "count(*)", "max(id)"
    )
    assert (materialized_df.count(), n_rows, max_id) == (7, 7, 6)
    assert materialize_with_metrics(
        spark.range(7).where("false"), "count(*)", "max(id)"
    )[1:] == (0, None)
