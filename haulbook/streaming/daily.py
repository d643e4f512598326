"""Additive daily trip and fleet utilisation metrics, maintained by streaming aggregations.

Spark holds the running sums as state, which grows only with days and carriers, and emits the sums
updated by each batch. These are then upserted into a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from haulbook.functions.exact import percent, published, ratio
from haulbook.functions.periods import month_key
from haulbook.operators.rollup import sum_by_keys, union_by_name
from haulbook.operators.rows import first_per_key, project
from haulbook.reports.fleet import with_used_pct
from haulbook.settings import DEFAULTS, Settings
from haulbook.sources.merging import UpsertTable
from haulbook.sources.store import rebalance_for_write
from haulbook.staging.fleet import FLEET_COUNTS, fleet
from haulbook.staging.trips import TRIP_SUM_COLUMNS, union_operator_trips, trip_facts
from haulbook.streaming.runner import (
    STATE_PARTITIONS,
    start_stream,
    with_state_partitions,
)


class DailyMetricsTable:
    """A table of daily metrics, partitioned by month and upserted by key from a stream."""

    key: tuple[str, ...]
    schema: str

    def __init__(
        self, spark: SparkSession, store: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.store = store
        self.settings = settings
        self.table = UpsertTable(
            spark,
            f"{store}/days",
            f"{self.schema}, month_key string",
            partition="month_key",
        )

    def read(self) -> DataFrame:
        """Read the metrics as of the last completed batch."""
        return published(self.table.read().drop("month_key"))

    def replace(self, metrics: DataFrame, batch_id: int) -> None:
        """Upsert the metrics updated by a batch."""
        changes = published(metrics).withColumn("month_key", month_key())
        self.table.merge(changes, self._latest_wins, batch_id)

    def _latest_wins(self, existing: DataFrame, changes: DataFrame) -> DataFrame:
        versions = union_by_name(
            [project(changes, "*", age="0"), project(existing, "*", age="1")]
        )
        return rebalance_for_write(
            first_per_key(versions, [*self.key, "month_key"], "age"), "month_key"
        )


class TripMetrics(DailyMetricsTable):
    """Each operator's daily trip totals, cost per kg and occupancy."""

    key = ("operator", "day")
    schema = (
        "operator string, day date, vehicles bigint, weight double, capacity double, "
        "freight double, stops double, cost_per_kg double, occupancy_pct double"
    )

    def start(
        self,
        trips_a: DataFrame,
        trips_b: DataFrame,
        every: str | None = None,
        state_partitions: int = STATE_PARTITIONS,
    ) -> StreamingQuery:
        """Start consuming both operators' trip streams."""
        facts = trip_facts(
            union_operator_trips(trips_a, trips_b, self.settings), self.settings
        )
        metrics = (
            sum_by_keys(facts, self.key, ["vehicles", *TRIP_SUM_COLUMNS])
            .withColumn("cost_per_kg", ratio("freight", "weight"))
            .withColumn("occupancy_pct", percent("weight", "capacity"))
        )
        stream = with_state_partitions(metrics, state_partitions)
        return start_stream(stream, self.replace, self.store, every)


class FleetUtilisation(DailyMetricsTable):
    """Daily counts of offered and used vehicles per carrier."""

    key = ("day", "carrier")
    schema = "day date, carrier string, offered bigint, used bigint, used_pct double"

    def start(
        self,
        offered: DataFrame,
        used: DataFrame,
        every: str | None = None,
        state_partitions: int = STATE_PARTITIONS,
    ) -> StreamingQuery:
        """Start consuming both vehicle streams.

        Usage is held in state and not emitted until the carrier has an offer for that day.
        """
        counts = sum_by_keys(
            fleet(offered, used).filter("carrier IS NOT NULL"), self.key, FLEET_COUNTS
        )
        metrics = with_used_pct(counts.filter("offered > 0"))
        stream = with_state_partitions(metrics, state_partitions)
        return start_stream(stream, self.replace, self.store, every)
