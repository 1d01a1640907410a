"""Tests for tables bucketed by commit."""

import re

import pytest

from codestrata.plans import features, loading, maintenance, refreshing
from codestrata.schemas import COMMIT_KEY
from codestrata.sources.warehouse import COMMIT_TABLES, Warehouse
from tests.building import rows, stopping_before
from tests.comparing import assert_same_rows

# Shuffles on the commit key per job. The remaining one repartitions the links after their join to the issue timestamps.
EXPECTED_SHUFFLE_COUNTS = {
    "issue_commit_metrics": 0,
    "issue_packages": 1,
    "issue_refactorings": 1,
    "package_refactorings": 1,
}


@pytest.fixture(scope="module")
def colocated(spark, tiny_dir, tmp_path_factory):
    """Return the path of a bucketed warehouse and the job results from before bucketing."""
    path = str(tmp_path_factory.mktemp("it's a warehouse"))
    loading.autopopulate_warehouse(spark, tiny_dir, path)
    baseline = {
        name: getattr(features, name)(spark, path).toArrow()
        for name in EXPECTED_SHUFFLE_COUNTS
    }
    assert set(rows(maintenance.colocate_warehouse(spark, path, 6), "n_buckets")) == {
        (6,)
    }
    return path, baseline


@pytest.fixture
def session(spark):
    """Return a session separate from the one that wrote the tables, with automatic broadcast joins disabled."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return new_session


def find_shuffles(df) -> list[str]:
    return re.findall(
        r"Exchange (.*)", df._jdf.queryExecution().executedPlan().toString()
    )


def test_all_five_tables_join_without_a_shuffle(session, colocated):
    joined_df, *other_dfs = (
        Warehouse(session, colocated[0])[name] for name in COMMIT_TABLES
    )
    for other_df in other_dfs:
        joined_df = joined_df.join(other_df, COMMIT_KEY)
    assert find_shuffles(joined_df) == [] and joined_df.count() > 0
    assert not [
        table for table in session.catalog.listTables() if not table.isTemporary
    ]


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_feature_jobs_return_same_rows_without_shuffling_bucketed_tables(
    session, colocated, name
):
    path, baseline = colocated
    result_df = getattr(features, name)(session, path)
    assert (
        sum("commit_hash" in shuffle for shuffle in find_shuffles(result_df))
        == EXPECTED_SHUFFLE_COUNTS[name]
    )
    assert baseline[name].num_rows > 0
    assert_same_rows(result_df, baseline[name])


def test_bucketing_survives_loads_updates_and_a_failed_rewrite(
    spark, tiny_dir, tmp_path
):
    path = str(tmp_path / "it's 100% a warehouse")
    maintenance.create_warehouse(spark, path)
    maintenance.colocate_warehouse(spark, path, 3)
    table = Warehouse(spark, path).history("git_commits")
    assert table.read().count() == 0

    assert_same_rows(
        loading.load_commits(spark, tiny_dir, path),
        loading.load_commits(spark, tiny_dir),
    )
    assert table.n_buckets == 3
    refreshed_count = refreshing.refresh_commits(spark, tiny_dir, path).count()
    assert table.n_buckets is None
    maintenance.compact_warehouse(spark, path)
    with stopping_before("_committed"):
        table.bucket(5)
    assert (table.n_buckets, table.read().count()) == (3, refreshed_count)


def test_rejects_missing_warehouse(spark, warehouse_dir):
    with pytest.raises(FileNotFoundError):
        maintenance.colocate_warehouse(spark, warehouse_dir)
