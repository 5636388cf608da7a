import os
from pathlib import Path

import pytest

from tests.feeds import FakeTopic
from tests.odd_tables import write_edge_case_tables
from traceloom.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "traceloom-tests",
        {
            "spark.master": "local[2]",
            "spark.driver.memory": "4g",
            # The tests run many short jobs, so fast JIT compilation matters more than optimized code.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.sql.shuffle.partitions": "2",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so test with an unusual UTC offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> Path:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def feed(tmp_path) -> FakeTopic:
    return FakeTopic(tmp_path)


@pytest.fixture
def set_limit(spark):
    """Lower a per-task limit for one test, so small inputs exercise the plan for large inputs."""
    overridden_settings = []

    def override_limit(limit, value):
        spark.conf.set(limit.setting, value)
        overridden_settings.append(limit.setting)

    yield override_limit
    for setting in overridden_settings:
        spark.conf.unset(setting)
