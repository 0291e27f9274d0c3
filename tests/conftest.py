"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from quotelake.lake import Lake
from quotelake.operators.slices import MIN_SLICE_ROWS_SETTING
from quotelake.session import build_session, session_settings

pytest.register_assert_rewrite("tests.support")

# Each Hypothesis example runs a Spark job, so limit the example count and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a DST-observing zone far from UTC to expose time zone bugs."""
    session = build_session(
        "quotelake-tests",
        local_cores=os.cpu_count(),
        settings={
            "spark.driver.memory": "4g",
            "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the test data root, which has one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark):
    """Create an empty lake."""
    return Lake.scratch(spark)


@pytest.fixture
def small_slices(spark):
    """Lower the skewed-key threshold so that small inputs exercise the sliced plans."""
    with session_settings(spark, {MIN_SLICE_ROWS_SETTING: "2"}):
        yield
