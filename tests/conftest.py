import os
from pathlib import Path

import pytest

from tests.awkward import build_edge_case_tables, build_model_tables, write_tables
from wheelsdown.session import create_session_builder, shared_folder
from wheelsdown.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    session = (
        create_session_builder("tests")
        # Retry failed tasks, as a cluster would.
        .master("local[*,2]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        # Stop AQE from coalescing small inputs into one partition, so they behave like large ones.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def own_shared_folder(spark, tmp_path, monkeypatch):
    """Provide an isolated scratch directory, since other applications may use the session's."""
    shared_folder(spark)
    monkeypatch.setattr(
        "wheelsdown.session.shared_folder", lambda _: str(tmp_path / "shared")
    )
    return tmp_path / "shared"


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    return write_tables(
        spark, str(tmp_path_factory.mktemp("awkward")), build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    """Write a dataset in which all tables except the model tables are empty."""
    tables = dict.fromkeys(SCHEMAS, []) | build_model_tables()
    return write_tables(spark, str(tmp_path_factory.mktemp("empty")), tables)
