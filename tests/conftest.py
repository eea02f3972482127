"""Fixtures shared by all tests."""

import os

import pytest

from codeassay.plans.prediction import save_serving_model
from codeassay.session import get_spark
from codeassay.sources.tables import read_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_spark(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root):
    """Return the sf0.01 dataset directory, with a few hundred source files per table."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def tiny_data_dir(data_root):
    """Return the sf0.001 dataset directory, with a few dozen source files per table."""
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def model_dir(spark, data_dir, tmp_path_factory):
    """Return a directory containing a training set and a saved serving model."""
    output_dir = str(tmp_path_factory.mktemp("model"))
    save_serving_model(read_table(spark, data_dir, "labeled_files"), output_dir)
    return output_dir
