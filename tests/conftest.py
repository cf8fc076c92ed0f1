from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from paysieve.sources.tables import read_table
from paysieve.storage import Folder
from paysieve.training.models import FraudModel
from paysieve.training.registry import load_current_model
from paysieve.training.runs import train_for_scoring
from tests.hostile_tables import HostileTables
from tests.support import FORCE_SKEW_HANDLING_CONF, Tables, create_isolated_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A plain SparkSession in a time zone far from UTC, so that tests cannot rely on the library's defaults."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """The directory that contains the sample tables for each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root: Path) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    tables = Tables(tmp_path_factory.mktemp("hostile"))
    HostileTables(seed=1).fill(tables)
    return tables.path


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return Tables(tmp_path_factory.mktemp("empty")).path


@pytest.fixture(scope="session")
def model_dir(
    spark: SparkSession, sample_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """A registry with one scoring model, trained on the sample tables. Tests treat it as read-only."""
    registry = Folder(spark, str(tmp_path_factory.mktemp("models")))
    train_for_scoring(read_table(spark, sample_dir, "training_rows"), registry)
    return registry.path


@pytest.fixture(scope="session")
def model(spark: SparkSession, model_dir: str) -> FraudModel:
    return load_current_model(Folder(spark, model_dir))


@pytest.fixture
def tables(spark: SparkSession, tmp_path: Path) -> Tables:
    """A data directory of empty tables for the test to populate."""
    return Tables(tmp_path / "data")


@pytest.fixture
def output(spark: SparkSession, tmp_path: Path) -> Folder:
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture
def split_session(spark: SparkSession) -> SparkSession:
    """A session that forces the query plans for large, skewed data, even on small inputs."""
    return create_isolated_session(spark, FORCE_SKEW_HANDLING_CONF)


@pytest.fixture(params=["spark", "split_session"], ids=["ordinary keys", "hot keys"])
def either_session(request: pytest.FixtureRequest) -> SparkSession:
    """Run the test with both the default and the skew-handling query plans."""
    return request.getfixturevalue(request.param)
