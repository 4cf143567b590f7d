from __future__ import annotations

import os

import pytest

from modelvane.session import build_session, run_concurrently
from modelvane.sources.catalog import Namespace
from tests.support.awkward import generate_edge_case_tables, generate_degenerate_tables
from tests.support.tables import write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="check the jobs on this folder instead of the usual ones",
    )
    parser.addoption(
        "--degenerate",
        action="store_true",
        help="also check the jobs on constant and extreme tables",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone far from UTC with daylight saving, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def data_dirs(request, tmp_path_factory, sample_dir, awkward_dir):
    """Return directories of sample, edge-case, empty and, if requested, degenerate tables."""
    variants = {"empty": {}} | (
        generate_degenerate_tables()
        if request.config.getoption("--degenerate", False)
        else {}
    )
    synthetic_dirs = [
        write_tables(tmp_path_factory.mktemp(name), **tables)
        for name, tables in variants.items()
    ]
    return request.config.getoption("--tables", None) or [
        sample_dir,
        awkward_dir,
        *synthetic_dirs,
    ]


@pytest.fixture
def on_all_tables(spark, data_dirs):
    """Return a function that runs a check concurrently on each directory in `data_dirs`."""
    return lambda check: run_concurrently(
        spark, *(lambda data_dir=data_dir: check(data_dir) for data_dir in data_dirs)
    )


@pytest.fixture
def namespace(spark):
    return Namespace.open(spark)


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a session config value for the duration of a test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(setting):
    """Disable partition coalescing so that small test data is distributed like a large table."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
