import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from shelfprice.scaling.joins import ROWS_PER_TASK_SETTING
from shelfprice.session import build_session
from shelfprice.sources import csv_files, xml_files
from shelfprice.sources.blocks import scan_blocks
from shelfprice.sources.storage import materialize
from tests.support import awkward
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        # A time zone far from UTC exposes any result that depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session(local_cores=4, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on input tables that are given as lists of rows."""
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@contextmanager
def changed_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def blocks_of(spark, monkeypatch):
    """Return a function that sets the block size of text file scans without affecting Parquet.

    The function returns a list that records the task count of each scan.
    """

    def set_block_size(block_bytes: int) -> list[int]:
        prefix, task_counts = "spark.sql.files", []
        overrides = {
            f"{prefix}.maxPartitionBytes": str(block_bytes),
            f"{prefix}.openCostInBytes": "0",
        }

        def patched_scan(*args):
            with changed_settings(spark, overrides):
                blocks = materialize(scan_blocks(*args))
            task_counts.append(blocks.rdd.getNumPartitions())
            return blocks

        for reader in (csv_files, xml_files):
            monkeypatch.setattr(reader, "scan_blocks", patched_scan)
        return task_counts

    return set_block_size


@pytest.fixture
def as_if_large(spark):
    """Force large-table code paths on small tables: salted keys, many partitions, no broadcasts."""
    settings = {
        ROWS_PER_TASK_SETTING: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with changed_settings(spark, settings):
        yield


@pytest.fixture(params=[pytest.param("sample", marks=pytest.mark.slow), "awkward"])
def data_dir(request) -> str:
    """Provide sample tables with default settings, then edge-case tables with ``as_if_large``."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
