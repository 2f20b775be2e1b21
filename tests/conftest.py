import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from queuecast import register
from queuecast.rehearsal.queue import RecordingQueue
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local session that retries failed tasks once to mimic a cluster. Its time zone has a DST gap within the test data."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    register(session)
    yield session
    session.stop()


@pytest.fixture
def queue(spark):
    return RecordingQueue(spark)


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward_tables.write(
        tmp_path_factory.mktemp("empty"), keep=("queues", "routes")
    )
