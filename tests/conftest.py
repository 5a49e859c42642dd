import os
from pathlib import Path

import pytest

from insightmill.session import build_session
from insightmill.sources import Warehouse
from tests.odd_tables import CONFIG_TABLES, build_edge_case_tables
from tests.support import RecordingModel, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session that retries failed tasks once and uses a time zone with daylight saving."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of sample data with a few thousand realistic rows per table."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables():
    return build_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(odd_tables, tmp_path_factory):
    """Directory of small tables consisting mostly of edge cases."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables)


@pytest.fixture(scope="session")
def empty_dir(odd_tables, tmp_path_factory):
    """Directory in which only the config tables (prompts, judges and runs) contain rows."""
    tables = {
        name: rows if name in CONFIG_TABLES else [] for name, rows in odd_tables.items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture
def output(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def recorder(tmp_path):
    return RecordingModel(tmp_path / "requests.jsonl")
