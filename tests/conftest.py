import os
from pathlib import Path

import pytest

from cardwarden.session import build_session
from cardwarden.sources.scratch import SHARED_FOLDER_CONF_KEY

pytest.register_assert_rewrite("tests.support")

TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # A large UTC offset and a DST gap at midnight expose any time-zone-dependent logic.
    "spark.sql.session.timeZone": "America/Havana",
    "spark.driver.memory": "6g",
    # Test inputs are too small to benefit from the optimising JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[*]", TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_FOLDER_CONF_KEY, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """Return a session that treats all inputs as large: no broadcasts, and hot keys are split."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])
