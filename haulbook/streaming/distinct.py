"""Daily distinct customer counts for deliveries and redeliveries.

Exact distinct counts without a watermark would keep every delivery ever seen in the state store.
Instead, rows are logged to a table. Each batch is deduplicated against the log for the days it
covers, and only new customers increment the counts.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulbook.functions.periods import (
    expand_days,
    is_in_days,
    month_key,
    get_month_periods,
)
from haulbook.operators.execution import materialize_as_table, materialize_with_days
from haulbook.operators.joins import prefilter_by_key
from haulbook.operators.rollup import sum_by_keys, merge_measures
from haulbook.operators.rows import project
from haulbook.sources.files import Journal
from haulbook.sources.merging import make_additive_merge
from haulbook.sources.rules import Rules
from haulbook.sources.store import rebalance_for_write, read_stored, write_table
from haulbook.staging import occurrences
from haulbook.staging.invoices import (
    carrier_names,
    deliveries,
    departures,
    filter_operator_invoices,
)
from haulbook.streaming.batch_log import BatchLog
from haulbook.streaming.daily import DailyMetricsTable
from haulbook.streaming.runner import start_stream

_DEPARTURE_SOURCE_COLUMNS = (
    *("row_no", "empresa", "nff", "data_saida", "cod_cliente"),
    *("transportadora", "nome_transportadora", "placa"),
)


class CustomerCounts(DailyMetricsTable):
    """Daily metrics that count each customer once per key across all batches."""

    log_schema: str

    @cached_property
    def log(self) -> BatchLog:
        """The log of rows that the metrics are computed from."""
        return BatchLog(self.spark, f"{self.store}/rows", self.log_schema)

    def with_new_customers(
        self, batch_df: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the materialized batch and its (customer, key) pairs not seen in earlier batches."""
        batch_df, days = materialize_with_days(batch_df)
        dedup_key = ["customer", *self.key]
        # Spark broadcasts a small batch here, so that the log is scanned but not shuffled.
        duplicates = self.log.on(days, before_batch=batch_id).join(
            batch_df, dedup_key, "left_semi"
        )
        return batch_df, batch_df.select(*dedup_key).distinct().join(
            duplicates, dedup_key, "left_anti"
        )

    def add(self, metrics: DataFrame, batch_id: int) -> None:
        """Add a batch's metrics to the stored totals."""
        changes = metrics.withColumn("month_key", month_key())
        self.table.merge(
            changes, make_additive_merge([*self.key, "month_key"]), batch_id
        )


class DeliveryCounts(CustomerCounts):
    """Distinct customers per operator, day and monitored carrier."""

    key = ("operator", "day", "carrier_code")
    schema = "operator string, day date, carrier_code bigint, deliveries bigint"
    log_schema = "operator string, day date, carrier_code bigint, customer bigint"

    def start(
        self, invoices: DataFrame, rules: Rules, every: str | None = None
    ) -> StreamingQuery:
        """Start consuming the invoice stream."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            new_customers = materialize_as_table(
                self.with_new_customers(batch_df.distinct(), batch_id)[1]
            )
            self.log.append(new_customers, batch_id)
            self.add(
                sum_by_keys(
                    project(new_customers, "*", deliveries="1L"),
                    self.key,
                    ["deliveries"],
                ),
                batch_id,
            )

        stream = deliveries(invoices, rules, self.settings).select(
            *self.key, "customer"
        )
        return start_stream(stream, process_batch, self.store, every)


class RedeliveryCounts(CustomerCounts):
    """Redelivery occurrences, distinct customers and weight per operator, day and carrier."""

    key = ("operator", "day", "carrier")
    schema = (
        "operator string, day date, carrier string, occurrences bigint, redeliveries bigint, "
        "weight decimal(28, 6)"
    )
    log_schema = (
        "operator string, day date, customer bigint, invoice_no bigint, carrier_code bigint, "
        "carrier string, plate string, reason string, weight decimal(18, 6)"
    )

    def start(
        self,
        stream: DataFrame,
        invoices: DataFrame,
        rules: Rules,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start consuming occurrences, attributing carriers from the current ``invoices`` snapshot."""
        departures_df, names = self._departures_and_names(invoices)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            incidents, days = materialize_with_days(batch_df.filter("day IS NOT NULL"))
            days = expand_days(days, before=self.settings.departure_window_days)
            in_window = departures_df.filter(
                F.col("month_key").isin(get_month_periods(days)) & is_in_days(days)
            )
            candidates = prefilter_by_key(
                in_window.drop("month_key"), "invoice_no", incidents, "invoice_no"
            )
            attributed = occurrences.with_carrier(incidents, candidates, self.settings)
            redeliveries, new_customers = self.with_new_customers(
                occurrences.redeliveries(attributed, names, rules), batch_id
            )
            self.log.append(redeliveries, batch_id)
            occurrence_facts = project(
                redeliveries, *self.key, "weight", occurrences="1L"
            )
            redelivery_facts = project(new_customers, *self.key, redeliveries="1L")
            self.add(
                merge_measures(self.key, occurrence_facts, redelivery_facts), batch_id
            )

        incident_stream = occurrences.redelivery_incidents(stream, self.settings)
        return start_stream(incident_stream, process_batch, self.store, every)

    def _departures_and_names(self, invoices: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Write and return the departures, sorted by day, and the carrier names.

        A restart reuses the stored tables if the invoices and operator companies are unchanged.
        """
        departures_df = departures(filter_operator_invoices(invoices, self.settings))
        departures_df = departures_df.withColumn("month_key", month_key())
        names = carrier_names(invoices)
        paths = f"{self.store}/departures", f"{self.store}/carrier_names"
        checksum = invoices.agg(
            F.bit_xor(F.xxhash64(*_DEPARTURE_SOURCE_COLUMNS))
        ).first()[0]
        version = {
            "invoices": checksum,
            "of": [self.settings.company_a, self.settings.company_b],
        }
        journal = Journal(self.spark, f"{self.store}/invoice_versions")
        if journal.last() != version:
            journal.append({"rebuilding": True})
            sorted_departures = rebalance_for_write(
                departures_df, "day"
            ).sortWithinPartitions("month_key", "day")
            write_table(sorted_departures, paths[0], ["month_key"])
            write_table(names, paths[1])
            journal.append(version)
        return (
            read_stored(self.spark, paths[0], departures_df.schema),
            read_stored(self.spark, paths[1], names.schema),
        )
