"""Helpers for writing and reading result tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulbook.sources import files


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame with ``schema`` that Catalyst recognizes as an empty relation."""
    null_struct = F.lit(None).cast(_parse_schema(schema)).alias("row")
    return spark.range(1).select(null_struct).select("row.*").limit(0)


def _parse_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def read_stored(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a table with the given schema, or return an empty DataFrame if it does not exist."""
    schema = _parse_schema(schema)
    if not files.exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.load(path, file_format, schema, mode="FAILFAST").select(
        *schema.names
    )


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return a DataFrame that reads it back."""
    _build_writer(rows, partition_by, "static").save(path, file_format)
    return read_stored(rows.sparkSession, path, rows.schema, file_format)


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    _build_writer(rows, partition_by, "dynamic").parquet(path)


def rebalance_for_write(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Rebalance so small partitions produce one file each and large ones are split across tasks."""
    return rows.hint("rebalance", *partition_by)


def distribute_small_partitions(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Distribute uniformly small partitions across cores, since per-file overhead dominates."""
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, *partition_by
    )


def _build_writer(
    rows: DataFrame, partition_by: Sequence[str], overwrite_mode: str
) -> DataFrameWriter:
    writer = rows.write.mode("overwrite").partitionBy(*partition_by)
    return writer.options(partitionOverwriteMode=overwrite_mode, ignoreNullFields=False)
