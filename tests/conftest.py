"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from sunledger.session import build_session
from tests.awkward_fleet import generate_edge_case_tables
from tests.brute_force import IngestOutcome
from tests.support import connect_duckdb, expected_outcome, read_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the session time zone, so use an unusual one to expose any that do.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def conf(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_values = {}

    def set_option(name: str, value: str) -> None:
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_option
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="module")
def _started():
    with ThreadPoolExecutor(4) as pool:
        yield pool, {}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, _started):
    """Compute all selected cases of a test parametrized by `name` concurrently, and provide the current case's result.

    A single small Spark job leaves most cores idle, so this speeds up the suite considerably.
    """
    pool, futures = _started

    def get_result(compute: Callable[[str], object]):
        if request.node not in futures:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            futures.update(
                {
                    item: pool.submit(compute, item.callspec.params["name"])
                    for item in cases
                }
            )
        return futures[request.node].result()

    return get_result


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample fleet datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    """Return the path to a realistic fleet dataset that is large enough for model training."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def fleet(data_root, tmp_path_factory) -> str:
    """Write the smallest sample dataset with synthetic edge-case rows appended, and return its path."""
    base_dir = str(data_root / "sf0.001")
    now = max(row["time"] for row in read_rows(base_dir, "solar_readings"))
    edge_case_tables = generate_edge_case_tables(
        now, read_rows(base_dir, "register_map")
    )
    tables = {
        name: read_rows(base_dir, name) + rows
        for name, rows in edge_case_tables.items()
    }
    return write_tables(tmp_path_factory.mktemp("fleet"), **tables)


@pytest.fixture(scope="session")
def fleet_db(fleet):
    """Return a DuckDB connection to the `fleet` dataset."""
    return connect_duckdb(fleet)


@pytest.fixture(scope="session")
def outcome(fleet) -> IngestOutcome:
    """Return the expected result of ingesting the `fleet` dataset's landing records."""
    return expected_outcome(fleet)
