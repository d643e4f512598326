"""Incrementally refresh daily volume totals from loads of new and late-arriving invoices.

Each load is aggregated to delivery grain once and persisted. A day's totals are always recomputed
from the persisted deliveries of all loads, never incremented. As a result, a delivery split across
loads is counted once, and every step is idempotent.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.functions.exact import published
from haulbook.functions.periods import is_in_days
from haulbook.operators.rollup import sum_by_keys, union_by_name
from haulbook.reports.volume import DELIVERY_KEY, VOLUME_METRICS, VOLUME_SUM_COLUMNS
from haulbook.sources import files
from haulbook.sources.headers import SourceError
from haulbook.sources.layouts import INVOICES
from haulbook.sources.rules import Rules
from haulbook.sources.store import (
    distribute_small_partitions,
    read_stored,
    replace_partitions,
    write_table,
)
from haulbook.sources.tables import conform_to_layout
from haulbook.staging.volume import VOLUME_COLUMNS, volume

log = logging.getLogger(__name__)

_MEASURES_SCHEMA = "invoices bigint, weight decimal(38, 6), goods_value decimal(38, 6)"
DELIVERIES_SCHEMA = f"day date, customer_key string, carrier_key string, company string, {_MEASURES_SCHEMA}"
TOTALS_SCHEMA = (
    "day date, company string, invoices bigint, deliveries bigint, weight double, "
    "goods_value double, last_load int"
)


class DailyVolume:
    """Stored totals per day and company, partitioned by day."""

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        rules: Rules,
        columns: Sequence[str] = VOLUME_COLUMNS,
    ) -> None:
        self.spark = spark
        self.store = store
        self.rules = rules
        self.columns = sorted(columns)
        self._journal = files.Journal(spark, f"{store}/loads")

    def totals(self) -> DataFrame:
        """Read the stored totals. ``last_load`` is the latest load with a row for that day."""
        return read_stored(self.spark, f"{self.store}/totals", TOTALS_SCHEMA)

    def apply(self, load_no: int, path: str) -> list[str]:
        """Ingest a Parquet file or folder of invoices and return the days that were rebuilt.

        A load whose files are unchanged is skipped without being read. A changed load replaces its
        previous version. If the input columns or excluded customers change, all loads are re-read.
        """
        config = {
            "columns": self.columns,
            "excluded": sorted(self.rules.internal_customers),
        }
        state = self._journal.last() or {
            "recipe": config,
            "loads": {},
            "stale_days": [],
        }
        loads = state["loads"]
        signature = {"path": path, "files": self._fingerprint(path)}
        load_state = loads.setdefault(str(load_no), {"days": []})
        if any(load_state.get(key) != value for key, value in signature.items()):
            load_state.update(signature, applied=False)
        if state["recipe"] != config:
            log.warning(
                "the columns read or the exclusions changed: rebuilding all days"
            )
            for load in loads.values():
                load["applied"] = False
        pending = {
            number: load for number, load in loads.items() if not load["applied"]
        }
        if not pending:
            log.info("load %d is unchanged: skipped", load_no)
            return []

        stale_days = {
            *state["stale_days"],
            *(day for load in pending.values() for day in load["days"]),
        }
        for number, load in pending.items():
            load["days"] = self._keep_deliveries(number, load["path"])
            stale_days.update(load["days"])
        self._journal.append(
            {"recipe": config, "loads": loads, "stale_days": sorted(stale_days)}
        )
        self._rebuild(stale_days, loads)
        for load in pending.values():
            load["applied"] = True
        self._journal.append({"recipe": config, "loads": loads, "stale_days": []})
        return sorted(stale_days)

    def _fingerprint(self, path: str) -> str:
        if not files.exists(self.spark, path):
            raise SourceError(f"invoices: missing load {path}")
        digests = (
            hashlib.sha256(repr(entry).encode())
            for entry in files.walk_files(self.spark, path)
        )
        return f"{sum(int.from_bytes(digest.digest()) for digest in digests):x}"

    def _deliveries_path(self, number: str) -> str:
        return f"{self.store}/deliveries/load={number}"

    def _keep_deliveries(self, number: str, path: str) -> list[str]:
        """Write a load's deliveries, sorted by day for data skipping, and return their days."""
        invoices = conform_to_layout(
            self.spark.read.parquet(path), INVOICES.demanding(self.columns)
        )
        deliveries = sum_by_keys(
            volume(invoices, self.rules), [*DELIVERY_KEY, "company"], VOLUME_SUM_COLUMNS
        )
        widened = deliveries.withColumns(
            {
                name: F.col(name).cast("decimal(38, 6)")
                for name in ("weight", "goods_value")
            }
        )
        stored = write_table(
            widened.sortWithinPartitions("day"), self._deliveries_path(number)
        )
        return sorted(str(row.day) for row in stored.select("day").distinct().collect())

    def _rebuild(self, days: set[str], loads: dict[str, dict]) -> None:
        days_by_load = {
            number: days.intersection(load["days"]) for number, load in loads.items()
        }
        last_load_by_day = {
            day: n
            for n in sorted(map(int, days_by_load))
            for day in days_by_load[str(n)]
        }
        for day in sorted(days - set(last_load_by_day)):
            write_table(
                self.totals().drop("day").limit(0), f"{self.store}/totals/day={day}"
            )
        if not last_load_by_day:
            return
        stored_deliveries = union_by_name(
            read_stored(self.spark, self._deliveries_path(number), DELIVERIES_SCHEMA)
            for number, affected_days in days_by_load.items()
            if affected_days
        )
        map_entries = ", ".join(
            f"DATE '{day}', {number}" for day, number in last_load_by_day.items()
        )
        deliveries = sum_by_keys(
            stored_deliveries.filter(is_in_days(last_load_by_day)),
            [*DELIVERY_KEY, "company"],
            VOLUME_SUM_COLUMNS,
        )
        with_count = deliveries.withColumn("deliveries", F.lit(1))
        totals = sum_by_keys(with_count, ["day", "company"], VOLUME_METRICS)
        with_last_load = totals.withColumn(
            "last_load", F.expr(f"map({map_entries})[day]")
        )
        replace_partitions(
            distribute_small_partitions(published(with_last_load), "day"),
            f"{self.store}/totals",
            ["day"],
        )
