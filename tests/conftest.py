"""Shared Spark session and dataset fixtures."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from pricetide.schemas import DATASET_SCHEMAS
from pricetide.session import build_session
from pricetide.sources.table import Table
from pricetide.sources.warehouse import Warehouse
from tests import awkward
from tests.support import write_dataset_file


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stopping_at(monkeypatch):
    """Return a context manager that injects and expects a failure just before or after a write to the named table."""

    @contextmanager
    def inject_failure(table_name, after_writing=False):
        original_write = Table._write

        def write_or_fail(table, *args):
            if not table.path.endswith(f"/{table_name}"):
                return original_write(table, *args)
            if after_writing:
                original_write(table, *args)
            raise RuntimeError("stopped on purpose")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(Table, "_write", write_or_fail)
            yield

    return inject_failure


@pytest.fixture(scope="session")
def shop_dir():
    """Return the directory of the small sample shop datasets (sf0.01)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write edge-case datasets with ties, nulls, duplicates and malformed text, and return their directory."""
    directory = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward.generate_datasets().items():
        for part in range(3):
            write_dataset_file(directory, name, rows[part::3])
    return str(directory)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write empty datasets and return their directory."""
    directory = tmp_path_factory.mktemp("empty")
    for name in DATASET_SCHEMAS:
        write_dataset_file(directory, name, [])
    return str(directory)


@pytest.fixture(scope="session", params=["shop_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
