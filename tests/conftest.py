"""Fixtures shared by all tests."""

import os
import re
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelftalk.session import local_session
from tests.builders import create_data_dir
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return local_session("tests", cores=4)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a sample data directory large enough to train models on."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Create a data directory of edge-case rows."""
    return create_data_dir(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
    )


@pytest.fixture
def out(tmp_path: Path) -> Path:
    """Return the path of an output directory that does not exist yet."""
    return tmp_path / "out"


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Yield a function that overrides Spark session config for the duration of the test."""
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


@pytest.fixture
def shuffles(spark: SparkSession, monkeypatch, capsys) -> list[tuple[set[str], str]]:
    """Record the input columns and partitioning of each shuffle planned for a DataFrame write."""
    recorded, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget

    def write_spy(df):
        df.explain("formatted")
        exchanges = re.findall(
            r"\) Exchange\nInput (.*)\nArguments: (.*)", capsys.readouterr().out
        )
        recorded.extend(
            (set(re.findall(r"(\w+)#", cols)), partitioning)
            for cols, partitioning in exchanges
        )
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(write_spy))
    return recorded
