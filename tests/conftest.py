import os
from pathlib import Path

import pytest

from quotemill.operators.slicing import MIN_SLICE_ROWS_KEY
from quotemill.session import build_session
from quotemill.sources.files import ManagedLocation
from tests import odd_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session whose time zone has DST and a half-hour offset, since results must not depend on the zone.

    Skewed keys are sliced regardless of their row count, to exercise the code path used on large data.
    """
    settings = {
        "spark.master": "local[*]",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        MIN_SLICE_ROWS_KEY: "1",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "6g")
    session = build_session("quotemill-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample data")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_data.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_data.write_empty_datasets(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written to tables or scratch space during a test."""
    written_dfs = []
    original_write = ManagedLocation.write

    def record_write(location, df, *partition_by):
        written_dfs.append(df)
        original_write(location, df, *partition_by)

    monkeypatch.setattr(ManagedLocation, "write", record_write)
    return written_dfs
