import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark import cloudpickle
from pyspark.sql import SparkSession

import tests
from reelwire.operators.frames import SMALL_INPUT_SETTING
from reelwire.operators.skew import ROWS_PER_TASK_SETTING
from reelwire.session import create_local_session
from tests.support import odd_tables
from tests.support.frames import session_settings

cloudpickle.register_pickle_by_value(tests)

# Each example triggers a Spark job, so run a few examples with many cases in each.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Use a session time zone far from UTC to expose results that depend on it.
    session = create_local_session(
        8, settings={"spark.sql.session.timeZone": "Pacific/Auckland"}
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    """Force large-table code paths on small inputs: disable broadcasts and trigger skew handling."""
    thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        SMALL_INPUT_SETTING: "0",
        ROWS_PER_TASK_SETTING: "70",
    }
    with session_settings(spark, thresholds):
        yield
