"""Shared Spark session and directory fixtures. ``TEST_DATA_DIR`` must contain sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from codestrata.runtime import CHECKPOINT_DIR_KEY, build_session, local_settings

# Each example runs a Spark job over many generated rows, so a few examples give enough coverage.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with daylight saving. Results must not depend on the session time zone."""
    conf = local_settings(memory="6g") | {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("scratch")),
    }
    session = build_session("codestrata tests", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def warehouse_dir(tmp_path) -> str:
    return str(tmp_path / "warehouse")
