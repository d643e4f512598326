"""Change data capture from full snapshots of a manually maintained schedule.

A snapshot may correct any day. Trip ids are neither unique nor stable, so snapshots are diffed on
entire rows: identical rows cancel out, and the rest are inserts or deletes. Changes are written to
the change log first, then applied from the log to the stored tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from haulbook.functions.exact import published
from haulbook.functions.periods import month_key
from haulbook.operators.rollup import sum_by_keys, merge_measures
from haulbook.operators.rows import project
from haulbook.sources.merging import MergeFunction, UpsertTable
from haulbook.sources.store import rebalance_for_write, read_stored, write_table
from haulbook.staging.trips import TRIP_SUM_COLUMNS

_MEASURES_SCHEMA = ", ".join(f"{name} decimal(28, 9)" for name in TRIP_SUM_COLUMNS)
TOTALS_SCHEMA = f"day date, trips bigint, {_MEASURES_SCHEMA}, month_key string"

# One row per distinct trip, with its occurrence count in ``trips``. In the change log, deletes
# have negative counts.
TRIP_SCHEMA = (
    f"trip_id bigint, day date, vehicle string, {_MEASURES_SCHEMA}, km_band string, route string, "
    "driver string, month_key string, trips bigint"
)


class ScheduleVersions:
    """The latest version's trips and daily totals, partitioned by month, plus a full change log."""

    def __init__(self, spark: SparkSession, store: str) -> None:
        self.spark = spark
        self.store = store
        self.trips = UpsertTable(
            spark, f"{store}/trips", TRIP_SCHEMA, partition="month_key"
        )
        self.totals = UpsertTable(
            spark, f"{store}/totals", TOTALS_SCHEMA, partition="month_key"
        )
        self._columns = [name for name in self.trips.schema.names if name != "trips"]

    def receive(self, snapshot: DataFrame) -> DataFrame:
        """Ingest a full snapshot of ``staging.trips.trips_of_a`` and return the changes.

        Only changed month partitions are written. An unchanged snapshot does not advance the version.
        """
        version = (self.trips.last_batch() or 0) + 1
        if self.totals.last_batch() == version:
            self._apply(version)
            version += 1
        incoming = project(snapshot, "*", month_key=month_key(), trips="1L").to(
            self.trips.schema
        )
        retractions = project(self.trips.read(), *self._columns, trips="-trips")
        deltas = merge_measures(self._columns, incoming, retractions).filter(
            "trips != 0"
        )
        write_table(deltas, self._log(version))
        self._apply(version)
        return self.changes(version)

    def changes(self, version: int) -> DataFrame:
        """Read the rows that a version added or removed. Versions are numbered from 1."""
        return read_stored(self.spark, self._log(version), self.trips.schema)

    def days_after(self, changes: DataFrame) -> DataFrame:
        """Return each day's ``added`` and ``removed`` counts and stored totals (0 if deleted)."""
        change_counts = project(
            changes, "day", added="greatest(trips, 0)", removed="greatest(-trips, 0)"
        )
        return published(
            merge_measures(["day"], change_counts, self.totals.read().drop("month_key"))
        )

    def _log(self, version: int) -> str:
        return f"{self.store}/changes/version={version}"

    def _apply(self, version: int) -> None:
        changes = self.changes(version)
        day_keys = ["day", "month_key"]
        # Cast down to the precision of a source value so that the product keeps its full scale.
        delta_exprs = {
            n: f"CAST({n} AS DECIMAL(24, 9)) * CAST(trips AS DECIMAL(13))"
            for n in TRIP_SUM_COLUMNS
        }
        daily_deltas = sum_by_keys(
            project(changes, *day_keys, "trips", **delta_exprs),
            day_keys,
            ["trips", *TRIP_SUM_COLUMNS],
        )
        self.totals.merge(
            daily_deltas.to(self.totals.schema), _make_delta_merger(day_keys), version
        )
        self.trips.merge(changes, _make_delta_merger(self._columns), version)


def _make_delta_merger(keys: Sequence[str]) -> MergeFunction:
    def merge_deltas(stored: DataFrame, changes: DataFrame) -> DataFrame:
        return rebalance_for_write(
            merge_measures(keys, stored, changes).filter("trips > 0"), "month_key"
        )

    return merge_deltas
