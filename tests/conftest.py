"""Shared test fixtures. ``TEST_DATA_DIR`` points to the directory containing the sample tables."""

import os
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import DataFrameWriter

from fieldgauge.session import build_session
from fieldgauge.sources.tables import Tables
from tests.builders import write_tables
from tests.odd_tables import make_config_tables, make_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with DST and a half-hour offset, to catch timezone-dependent results."""
    settings = {
        "spark.driver.memory": "6g",
        # Test time is mostly query planning, which takes half the CPU time with only the C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tables(spark, data_dir) -> Tables:
    return Tables(spark, data_dir)


@pytest.fixture(scope="session")
def odd(spark) -> dict[str, list]:
    return make_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(odd, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd)


@pytest.fixture(scope="session")
def odd_tables(spark, odd_dir) -> Tables:
    return Tables(spark, odd_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Create an input directory in which only the config tables (codes, rules and weights) have rows."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **make_config_tables(Random(0))
    )


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them on teardown."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def saved_plans(spark, configure, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that is checkpointed or written as Parquet."""
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    plans = []

    def spy_on(cls, method_name, get_df) -> None:
        original_method = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            plans.append(get_df(self)._jdf.queryExecution().executedPlan().toString())
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    spy_on(type(spark.range(0)), "checkpoint", lambda df: df)
    spy_on(DataFrameWriter, "parquet", lambda writer: writer._df)
    return plans
