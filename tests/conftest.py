"""Shared fixtures: one local Spark session for all tests and the sample data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from eventweir.session import build_session
from eventweir.settings import Settings
from tests.helpers import LARGE_DATA_CONF, DataFolder, session_settings
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def small(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def medium(samples) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def odd(tiny, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd") / "data", tiny)


@pytest.fixture
def data(tiny, tmp_path) -> DataFolder:
    return DataFolder(tmp_path / "data", tiny)


@pytest.fixture
def settings(tmp_path) -> Settings:
    """Settings with a warehouse that persists across runs, one file per batch, and no retries to mask failures."""
    return Settings(
        warehouse=str(tmp_path / "warehouse"), max_files_per_batch=1, retries=0
    )


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="module")
def _started():
    with ThreadPoolExecutor(8) as pool:
        yield pool, {}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def run_ahead(request, _started):
    """Run `func(name)` concurrently for all cases of a test parametrized by `name`; each case gets its own result.

    A job on small tables leaves most cores idle, so running several in parallel saves minutes.
    """
    pool, futures = _started
    test_name = request.node.originalname

    def get_result(func):
        if test_name not in futures:
            test_cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            futures[test_name] = {
                item.name: pool.submit(func, item.callspec.params["name"])
                for item in test_cases
            }
        return futures[test_name][request.node.name].result()

    return get_result
