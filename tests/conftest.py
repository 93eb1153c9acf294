import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starcast.session import build_session
from starcast.sources.inputs import InputFolder
from tests.awkward_site import write_edge_case_dataset
from tests.builders import LARGE_SCALE_SETTINGS, open_database, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Share one SparkSession across the test run, stopping it only if this fixture started it."""
    if active_session := SparkSession.getActiveSession():
        yield active_session
        return
    local_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session("starcast-tests", "local[*]", local_conf) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def inputs(spark, data_dir) -> InputFolder:
    return InputFolder(spark, data_dir)


@pytest.fixture(scope="session")
def database(data_dir):
    return open_database(data_dir)


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(output_dir)
    return str(output_dir)


@pytest.fixture
def nothing_fits_broadcast(spark):
    """Disable broadcast joins and partition coalescing so small data gets large-scale query plans."""
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def either_scale(request):
    """Run a test twice: once with broadcast joins and once with the large-scale settings."""
    if request.param == "large":
        request.getfixturevalue("nothing_fits_broadcast")
