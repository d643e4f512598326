"""Shared pytest fixtures for the Spark session and input directories."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from haulbook.session import build_session
from tests.odd_rows import generate_edge_case_tables
from tests.support import LARGE_INPUT_CONF, PlanLog, configured, write_inputs

# Jobs on tiny tables finish too quickly to benefit from the optimising JIT compiler.
TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    ),
}

# Matches Python UDFs, Cartesian and nested loop joins, and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin"
    r"|windowspecdefinition\((specifiedwindowframe|\S+ (ASC|DESC))"
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("local[*]", TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folders(
    data_root: Path, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    """Return the input directories for the sample, edge-case and empty datasets."""
    return {
        "sample": str(data_root / "sf0.001"),
        "odd": write_inputs(
            tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
        ),
        "empty": write_inputs(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def inputs(tmp_path: Path) -> Callable[..., str]:
    """Return a factory that writes the given rows for each table to a new input directory."""
    counter = count()
    return lambda **tables: write_inputs(tmp_path / f"input-{next(counter)}", **tables)


@pytest.fixture
def without_broadcast(spark: SparkSession) -> Iterator[None]:
    with configured(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(scope="module")
def plan_log(spark: SparkSession) -> PlanLog:
    log = PlanLog(spark)
    log.take_new()
    return log


@pytest.fixture
def only_scalable_plans(plan_log: PlanLog) -> Iterator[None]:
    """Fail if any query plan executed so far in the module contains an unscalable operator."""
    yield
    assert not [
        plan for plan in plan_log.take_new() if UNSCALABLE_PLAN_PATTERN.search(plan)
    ]
