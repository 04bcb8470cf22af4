import os
from pathlib import Path

import pytest

from daypart.session import start_session
from daypart.sources.inputs import GRAIN_SETTING
from tests import odd_tables
from tests.support import NO_BROADCASTS, NO_COALESCING, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession in a time zone with daylight saving, to expose any dependence on the session time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Denver",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
    }
    session = start_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.build())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def data_dir(request):
    """Parametrize over the input directories: realistic samples, small edge-case tables and empty tables."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def as_if_large(spark):
    """Simulate large inputs: disable broadcast joins and partition coalescing, and partition stored tables by day."""
    with settings(spark, NO_BROADCASTS | NO_COALESCING | {GRAIN_SETTING: "day"}):
        yield
