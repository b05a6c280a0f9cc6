import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables, write_tables
from trailhouse import build_session
from trailhouse.operators import skew

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("workspace")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("trailhouse-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shop_data() -> Path:
    """Return the directory containing the shop dataset at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical(shop_data: Path) -> str:
    return str(shop_data / "sf0.01")


@pytest.fixture(scope="session")
def large(shop_data: Path) -> str:
    return str(shop_data / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def small_hot_keys(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the hot-key threshold to ten rows so that small tables exercise skew handling."""
    monkeypatch.setattr(skew, "HOT_FROM_ROWS", 10)
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)


@pytest.fixture
def skewed(tmp_path: Path, small_hot_keys: None) -> str:
    return write_tables(tmp_path, generate_edge_case_tables(seed=2))


@pytest.fixture(params=["typical", "awkward", "skewed", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the four input data directories."""
    return request.getfixturevalue(request.param)
