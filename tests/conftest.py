import os
import tempfile

import pytest

from vigilant.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]", app_name="vigilant-tests", shuffle_partitions=4,
        checkpoint_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"),
        extra={"spark.ui.showConsoleProgress": "false",
               "spark.sql.execution.arrow.pyspark.enabled": "true"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (and odd)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
