import os

import pytest
from pyspark.sql import SparkSession

from citymart.settings import Settings
from citymart.sinks.warehouse import Warehouse
from tests.odd_tables import build_edge_case_tables
from tests.support import write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "4")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "OFF")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def archives(tmp_path_factory) -> dict[str, str]:
    """Return dataset directories by name: one per scale factor, a small edge-case dataset and an empty one."""
    dirs_by_scale = {
        scale: f"{os.environ['TEST_DATA_DIR']}/{scale}"
        for scale in ("sf0.001", "sf0.01", "sf0.1")
    }
    edge_case_dir = write_archive(
        tmp_path_factory.mktemp("odd"), build_edge_case_tables()
    )
    return {
        **dirs_by_scale,
        "odd": edge_case_dir,
        "empty": write_archive(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    return inbox_dir


@pytest.fixture
def new_warehouse(spark, tmp_path_factory, inbox):
    """Return a factory for empty warehouses that read company files from ``inbox``."""

    def create_warehouse(**overrides) -> Warehouse:
        base_dir = tmp_path_factory.mktemp("warehouse")
        namespaces = {
            "raw_namespace": f"raw_{base_dir.name}",
            "mart_namespace": f"mart_{base_dir.name}",
        }
        return Warehouse(
            spark,
            Settings(
                f"{base_dir}/our data",
                company_files=str(inbox),
                **{"buckets": 2, **namespaces, **overrides},
            ),
        )

    return create_warehouse


@pytest.fixture
def warehouse(new_warehouse) -> Warehouse:
    return new_warehouse()
