"""Shared Spark session and test data fixtures."""

import os

import pytest
from hypothesis import HealthCheck, settings

from vitrine.session import local_settings, start_session

settings.register_profile(
    "spark",
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

_TEST_SETTINGS = {
    # The test data spans a DST transition in this time zone, which must not affect any result.
    "spark.sql.session.timeZone": "America/New_York",
    # Test queries are too short to benefit from the JVM's optimizing JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
    "spark.sql.shuffle.partitions": "2",
}


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        "tests", local_settings(cores=4, memory="2g") | _TEST_SETTINGS
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
