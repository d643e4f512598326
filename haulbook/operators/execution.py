"""Helpers for materializing reused DataFrames and running independent actions concurrently."""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from haulbook.operators.rows import aliased
from haulbook.sources.files import remove_at_exit

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_CONCURRENT_ACTIONS = 8
OBSERVATION_WAIT_SECONDS = 10

Result = TypeVar("Result")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate results, which all executors can access.

    It must be configured on a cluster. Only a local session falls back to a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not folder:
        if context.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="haulbook-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder, for a job that has no output folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_path(spark: SparkSession, purpose: str, suffix: str = "") -> Iterator[str]:
    """Yield a unique path in the shared folder, then register it for removal at process exit."""
    path = new_scratch_path(spark, purpose) + suffix
    yield path
    remove_at_exit(spark, path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame,
    keep: Callable[[DataFrame], DataFrame] = materialize,
    /,
    **metrics: Column | str,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` with ``keep`` and compute bounded-size aggregates in the same pass.

    Spark delivers observed metrics through an event queue, which may drop events under load. In
    that case the metrics are recomputed from the materialized rows.
    """
    observation = Observation()
    materialized = keep(rows.observe(observation, *aliased(**metrics)))
    # ``Observation.get`` has no timeout, so call it only after the future has completed.
    future = observation._jo.future()
    deadline = time.monotonic() + OBSERVATION_WAIT_SECONDS
    while time.monotonic() < deadline:
        if future.isCompleted():
            return materialized, observation.get
        time.sleep(0.002)
    return materialized, materialized.agg(*aliased(**metrics)).first().asDict()


def materialize_with_days(rows: DataFrame) -> tuple[DataFrame, list[date]]:
    """Like ``materialize_as_table``, but also return the sorted distinct days.

    The number of days is bounded by the date range, so they are safe to collect.
    """
    materialized, metrics = materialize_with_metrics(
        rows, materialize_as_table, days="collect_set(day)"
    )
    return materialized, sorted(metrics["days"])


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet so later joins are planned with accurate size statistics."""
    with scratch_path(rows.sparkSession, "table") as path:
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each action's shuffle files as soon as the action finishes."""
    previous = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def coalesce_for_sketch(rows: DataFrame) -> DataFrame:
    """Cap the partition count for a table-wide sketch, as one task merges all partial sketches."""
    spark = rows.sparkSession
    return rows.coalesce(
        max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    )


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}


def materialize_all(
    *dfs: DataFrame, keep: Callable[[DataFrame], DataFrame] = materialize
) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently with ``keep``."""
    actions = {str(i): partial(keep, df) for i, df in enumerate(dfs)}
    return list(run_concurrently(dfs[0].sparkSession, actions).values())
