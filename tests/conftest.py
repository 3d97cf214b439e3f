"""Shared fixtures.

Jobs are tested on hand-built edge-case tables and on the ``TEST_DATA_DIR`` subdirectories listed in ``TEST_TABLES``.
The session time zone has a half-hour UTC offset, to expose any dependence on the time zone.
"""

import os
from pathlib import Path

import pytest

from newsloom.session import build_session
from tests.brute_force import ReferenceTables
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        # Tests run many short jobs, where the optimising JIT compiler (C2) costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session(4, spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def sample_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(
    scope="session", params=os.environ.get("TEST_TABLES", "built,sf0.01").split(",")
)
def data_dir(request):
    if request.param == "built":
        return request.getfixturevalue("odd_dir")
    return str(request.getfixturevalue("sample_root") / request.param)


@pytest.fixture(scope="session")
def tables(data_dir):
    return ReferenceTables(data_dir)
