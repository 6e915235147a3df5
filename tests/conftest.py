import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from rowtide.session import build_session
from tests.awkward_data import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tests",
        {
            # Use four cores and retry a failed task once.
            "spark.master": "local[4,2]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # This time zone has a half-hour offset and a DST transition during the test month.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir, seed=1)
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample dataset and the edge-case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="module")
def start_cases(request):
    """Submit a check to a thread pool for each selected case of a module's only parametrized test.

    Small jobs are dominated by single-threaded query planning, so running them concurrently is
    much faster. Futures are keyed by test name; each test waits for its own result.
    """
    pool = ThreadPoolExecutor(5)
    cases = [item for item in request.session.items if item.module is request.module]

    def submit_cases(check) -> dict[str, Future]:
        return {case.name: pool.submit(check, **case.callspec.params) for case in cases}

    yield submit_cases
    pool.shutdown(cancel_futures=True)
