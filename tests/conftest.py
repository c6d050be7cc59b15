"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tallywing.plans.joins import BROADCAST_SETTING
from tallywing.session import build_session
from tallywing.sources.folders import HadoopPath
from tests.brute_force import group_rows
from tests.odd_tables import (
    REVISED_ARCHIVES,
    write_edge_case_tables,
    build_zipped_shapefile,
)
from tests.support import read_table_rows


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
    }
    session = build_session("tallywing-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sightings(data_dir):
    """Return the rows of the observations table in ``data_dir`` as dictionaries."""
    return read_table_rows(data_dir, "observations")


@pytest.fixture(scope="session")
def layer_folder(tmp_path_factory):
    """Write the revised edge-case boundaries as zipped shapefiles and return their directory."""
    folder = tmp_path_factory.mktemp("layer")
    for name, areas in REVISED_ARCHIVES.items():
        (folder / name).write_bytes(build_zipped_shapefile(areas))
    return str(folder)


@pytest.fixture(scope="session")
def export_folder(odd_dir, tmp_path_factory):
    """Write the edge-case exports as CSV files and return their directory."""
    folder = tmp_path_factory.mktemp("exports")
    for name, lines in group_rows(
        read_table_rows(odd_dir, "export_lines"), "file_name"
    ).items():
        (folder / name).write_bytes(
            "".join(line["line_text"] + "\n" for line in lines).encode()
        )
    return str(folder)


@pytest.fixture
def stopped_before_commit(monkeypatch):
    """Return a context manager that interrupts a job between writing and committing a version."""
    original_write_text = HadoopPath.write_text

    def fail_on_commit_marker(path, text):
        if str(path).endswith("_COMMITTED"):
            raise InterruptedError("stopped on purpose")
        original_write_text(path, text)

    @contextmanager
    def interrupt_commit():
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(HadoopPath, "write_text", fail_on_commit_marker)
            yield

    return interrupt_commit


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Force the large-input code paths: no broadcasts, many tasks, many Arrow batches."""
    configure(
        {
            BROADCAST_SETTING: "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        }
    )
