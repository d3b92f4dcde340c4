import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_shop
from tests.rows import write_tables
from tests.sizes import LARGE_DATA_CONF, lower_size_limits
from tillhouse.session import build_session
from tillhouse.sources.scratch import shared_folder


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).resolve().parents[1]),
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder() -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001 and sf0.01"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(sample_folder) -> str:
    return f"{sample_folder}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables(sample_folder) -> str:
    return f"{sample_folder}/sf0.01"


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_shop.tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def scratch_folder(spark) -> Path:
    """Return the directory for the session's checkpoints and intermediate tables."""
    shared_folder(spark)
    return Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session config for the duration of a test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure) -> None:
    """Disable AQE partition coalescing so small inputs stay spread across shuffle partitions like large ones."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def as_if_huge(monkeypatch, configure) -> None:
    lower_size_limits(monkeypatch)
    for key, value in LARGE_DATA_CONF.items():
        configure(key, value)


@pytest.fixture(params=["small", "huge"])
def at_either_size(request) -> None:
    """Run a test twice: with the default settings and with the large-data settings from `as_if_huge`."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
