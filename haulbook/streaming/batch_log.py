"""An append-only table for streaming micro-batches."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulbook.functions.periods import is_in_days, month_key, get_month_periods
from haulbook.sources import files
from haulbook.sources.store import (
    rebalance_for_write,
    empty_table,
    read_stored,
    replace_partitions,
)


class BatchLog:
    """Dated rows partitioned by month and batch, so that replaying a batch is idempotent."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)

    def append(self, df: DataFrame, batch_id: int, regroup: bool = True) -> None:
        """Append a batch, sorted by day to enable data skipping on date filters.

        With ``regroup=False`` there is no shuffle, and each task writes a file per month it holds.
        """
        output = df.to(self.schema).withColumns(
            {"month_key": month_key(), "batch": F.lit(batch_id)}
        )
        if regroup:
            output = rebalance_for_write(output, "month_key")
        sorted_output = output.sortWithinPartitions("month_key", "batch", "day")
        replace_partitions(sorted_output, self.path, ["month_key", "batch"])

    def read(self) -> DataFrame:
        """Read all rows."""
        return read_stored(self.spark, self.path, self.schema)

    def on(self, days: Collection[date], before_batch: int | None = None) -> DataFrame:
        """Read the rows for ``days``, optionally limited to batches before ``before_batch``.

        Only the partitions of the relevant months are listed.
        """
        paths = (f"{self.path}/month_key={month}" for month in get_month_periods(days))
        existing_paths = [path for path in paths if files.exists(self.spark, path)]
        if not existing_paths:
            return empty_table(self.spark, self.schema)
        read_schema = StructType([*self.schema]).add("batch", "long")
        df = (
            self.spark.read.schema(read_schema)
            .option("basePath", self.path)
            .parquet(*existing_paths)
        )
        if before_batch is not None:
            df = df.filter(F.col("batch") < before_batch)
        return df.filter(is_in_days(days)).select(*self.schema.names)
