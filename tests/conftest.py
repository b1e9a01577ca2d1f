import os

import pytest

from ordermill.session import build_session
from tests.awkward import write_edge_case_folder
from tests.builders import make_df, write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "FATAL",
    }
    session = build_session("local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_folder(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def orders(spark):
    """Return a factory that builds a DataFrame from order lines."""
    return lambda *lines: make_df(spark, "order_lines", lines)
