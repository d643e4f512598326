"""Helpers for reading a landing folder as a stream and running checkpointed streaming queries."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from haulbook.operators.execution import SHUFFLE_PARTITIONS_KEY
from haulbook.sources.layouts import LAYOUTS

STATE_PARTITIONS = 8


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``<landing_dir>/<table>`` using the table's declared schema."""
    reader = spark.readStream.schema(LAYOUTS[table].schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{landing_dir}/{table}")


def start_stream(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    store: str,
    interval: str | None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to ``on_batch``, checkpointing under ``store``.

    With a trigger interval such as '5 minutes', the query runs until stopped. Without one, it
    processes all available data and terminates, which suits scheduled jobs.
    """
    writer = stream.writeStream.outputMode("update").foreachBatch(on_batch)
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", f"{store}/progress").start()


def with_state_partitions(stream: DataFrame, num_partitions: int) -> DataFrame:
    """Return the stream in an isolated session that uses ``num_partitions`` state partitions.

    A query's shuffle partition count is fixed on its first run, and every batch commits a file per
    partition. The thousands used by batch jobs would be excessive for a few state rows per day.
    """
    shared_session = stream.sparkSession
    view = f"stream_{uuid.uuid4().hex}"
    isolated_session = shared_session.newSession()
    for name, value in (
        shared_session.conf.getAll.items() - isolated_session.conf.getAll.items()
    ):
        isolated_session.conf.set(name, value)
    isolated_session.conf.set(SHUFFLE_PARTITIONS_KEY, num_partitions)
    stream.createGlobalTempView(view)
    try:
        return isolated_session.table(
            f"{shared_session.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        shared_session.catalog.dropGlobalTempView(view)
