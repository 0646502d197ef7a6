"""Shared fixtures: the Spark session, data folders and an in-process database."""

import os
from pathlib import Path
from uuid import uuid4

import pytest

from tallymart.session import build_session
from tallymart.sources.scratch import SHARED_FOLDER_SETTING
from tests.support.frames import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_data():
    """Return the path to the synthetic wholesale dataset (about 60,000 order lines)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def new_database(spark):
    """Return a factory that builds JDBC options for an empty Derby database in Spark's JVM."""
    disable_log_property = (
        "derby.stream.error.method",
        "java.io.OutputStream.nullOutputStream",
    )
    spark._jvm.System.setProperty(*disable_log_property)
    return lambda: {"url": f"jdbc:derby:memory:test_{uuid4().hex};create=true"}
