import logging
import os

import pytest

from airtraffic.operators import relational
from airtraffic.queries.workspace import create_empty_workspace
from airtraffic.session import start_session
from tests import awkward
from tests.rows import write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample folders sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables()
    )


@pytest.fixture
def namespace(spark):
    return create_empty_workspace(spark)


@pytest.fixture
def job_log(caplog):
    caplog.set_level(logging.INFO, logger="airtraffic")
    return caplog


@pytest.fixture
def setting(spark):
    """Yield a function that sets a Spark config value for the duration of the test."""
    changed_keys = []

    def set_conf(key: str, value: str) -> None:
        changed_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def no_broadcasts(monkeypatch, setting):
    """Disable broadcasts by treating every table as too large."""
    monkeypatch.setattr(relational, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(relational, "BROADCAST_HASHES", -1)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
