"""Tests for the cleanup of scratch files and broadcast variables in chained stages."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from codestrata.runtime import (
    broadcast_value,
    run_materialized_stages,
    materialize,
    short_lived_scratch,
)
from tests.building import rows


def is_alive(shared) -> bool:
    return shared._jbroadcast.isValid()


def test_completed_stage_releases_scratch_files_and_broadcasts(spark):
    broadcasts, scratch_files = [], []

    def stage(df):
        assert not any(map(is_alive, broadcasts)) and not any(
            path.exists() for path in scratch_files
        )
        broadcasts.append(broadcast_value(spark, 10))
        incremented_df = materialize(
            df.selectExpr(f"id + {broadcasts[-1].value} AS id")
        )
        scratch_files.extend(
            Path(urlparse(uri).path) for uri in incremented_df.inputFiles()
        )
        return incremented_df

    outer_broadcast = broadcast_value(spark, 1)
    assert rows(run_materialized_stages(spark.range(2), [stage] * 3)) == [(30,), (31,)]
    assert (
        scratch_files
        and is_alive(outer_broadcast)
        and not any(map(is_alive, broadcasts))
    )


def test_scratch_context_releases_broadcasts_on_error(spark):
    with pytest.raises(KeyError), short_lived_scratch(spark):
        broadcast = broadcast_value(spark, 1)
        raise KeyError
    assert not is_alive(broadcast) and is_alive(broadcast_value(spark, 2))
