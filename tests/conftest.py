from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from dialrank.session import session_builder
from dialrank.sources import scratch
from tests.odd_tables import make_edge_case_tables
from tests.support import get_query_plan, setting, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        session_builder("dialrank-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a time zone far from UTC, with daylight saving time, to expose time zone dependencies.
        .config("spark.sql.session.timeZone", "America/Santiago")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at several sizes."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small table of schema-valid edge cases for every input and return the directory."""
    return write_inputs(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture
def split_groups(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing, which would merge split groups on small test data."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


@pytest.fixture
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def stored_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the query plans of all scratch tables written during the test, in order."""
    plans, original_store = [], scratch._stored

    def capture_plan_and_store(df: DataFrame, path: str) -> DataFrame:
        plans.append(get_query_plan(df))
        return original_store(df, path)

    monkeypatch.setattr(scratch, "_stored", capture_plan_and_store)
    return plans
