"""Fixtures shared by all tests."""

import os

import pyarrow.parquet as pq
import pytest

from gaugehouse.session import build_session
from gaugehouse.sources.dataset import INPUT_SCHEMAS
from gaugehouse.sources.warehouse import Warehouse
from tests.support import create_arrow_table, make_edge_case_readings


@pytest.fixture(scope="session")
def spark():
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        }
    )


@pytest.fixture(scope="session")
def data_dir():
    """Directory of input tables covering about seventy stations."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_data_dir():
    """Directory of input tables covering a few stations."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def large_data_dir():
    """Directory of input tables large enough to evaluate model accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="module", params=["sample", "made-up"])
def readings_dir(request, spark, data_dir, tmp_path_factory):
    """Input directory, parametrized over the sample data and synthetic edge-case readings."""
    if request.param == "sample":
        return data_dir
    input_dir = tmp_path_factory.mktemp("odd")
    for name in INPUT_SCHEMAS:
        rows = make_edge_case_readings() if name == "raw_readings" else []
        pq.write_table(create_arrow_table(rows, name), input_dir / f"{name}.parquet")
    return str(input_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark):
    """Simulate large inputs: disable auto-broadcast and coalescing, and lower AQE size limits."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
