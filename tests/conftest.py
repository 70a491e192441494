import os
from pathlib import Path

import pytest

from tests.support.odd_market import write_empty_market, write_edge_case_market
from tickerlake.session import session_builder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    # Retry a failed task once to mimic task retries on a cluster.
    session = (
        session_builder("tickerlake-tests")
        .master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", str(spark_dir / "warehouse"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark config for one test and restore the original values on teardown."""
    original_conf = {}

    def set_conf(settings: dict) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory containing one test dataset per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_market(tmp_path_factory.mktemp("odd_market"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_market(tmp_path_factory.mktemp("empty_market"))


@pytest.fixture(params=["typical", "odd"])
def data_dir(request) -> str:
    """Parametrize over a typical dataset and a generated one with edge-case rows and files."""
    return request.getfixturevalue(f"{request.param}_dir")
