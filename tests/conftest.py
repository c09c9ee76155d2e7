import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from orderloom.config import Config, Inputs, StreamSchedule, TopicConfig
from orderloom.session import build_session
from tests.shops import make_skewed_tables, write_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "orderloom tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.host": "127.0.0.1",
            "spark.driver.bindAddress": "127.0.0.1",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_shop(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_shop(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small shop dataset with nulls, duplicates and skewed keys, in two files per table."""
    return write_shop(
        tmp_path_factory.mktemp("awkward"), files=2, **make_skewed_tables()
    )


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark settings for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def nothing_is_small(settings: Callable[[dict], None]) -> None:
    """Disable automatic broadcast joins so small test tables exercise the large-table code paths."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def deploy(tmp_path: Path) -> Callable[..., Config]:
    """Return a factory for configs with a persistent warehouse and one file per micro-batch."""

    def make_config(folder: str | None = None, **tables: list[dict]) -> Config:
        return Config(
            Inputs(folder or write_shop(tmp_path / "inputs", **tables)),
            warehouse=str(tmp_path / "warehouse"),
            topic=TopicConfig(batch_bytes=1),
            schedule=StreamSchedule(drain=True),
        )

    return make_config
