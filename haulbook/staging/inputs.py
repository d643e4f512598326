"""Lazily built staging tables for an input folder."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from haulbook.operators.execution import (
    materialize_all,
    materialize_as_table,
    run_concurrently,
)
from haulbook.settings import DEFAULTS, Settings
from haulbook.sources.headers import SourceError
from haulbook.sources.layouts import INVOICES, LAYOUTS
from haulbook.sources.rules import Rules, read_rules
from haulbook.sources.tables import read_table
from haulbook.staging import (
    customers,
    fleet,
    invoices,
    manifests,
    occurrences,
    orders,
    trips,
    volume,
)


class Inputs:
    """The staging tables of an input folder. Each source is loaded once, on first use."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.settings = settings
        self._sources: dict[str, DataFrame] = {}

    def source(self, name: str) -> DataFrame:
        """Return a source table, validated against its layout."""
        if name not in self._sources:
            self._sources[name] = read_table(self.spark, self.folder, LAYOUTS[name])
        return self._sources[name]

    def require(self, *names: str) -> Inputs:
        """Load the named sources or 'rule_lists', reporting all failures in one ``SourceError``."""

        def get_load_error(name: str) -> str | None:
            try:
                _ = self.rules if name == "rule_lists" else self.source(name)
            except SourceError as error:
                return str(error)
            return None

        pending = (name for name in names if name not in self._sources)
        errors = run_concurrently(
            self.spark, {name: partial(get_load_error, name) for name in pending}
        )
        if any(errors.values()):
            raise SourceError("\n".join(filter(None, errors.values())))
        return self

    def parse_once(self) -> None:
        """Materialize invoices and incidents as narrow typed tables for jobs that reuse them."""
        tables = (
            invoices.select_report_columns(self.source("invoices"), self.settings),
            self.redelivery_incidents,
        )
        materialized = materialize_all(*tables, keep=materialize_as_table)
        self._sources["invoices"], self.redelivery_incidents = materialized

    @cached_property
    def rules(self) -> Rules:
        """The rule lists."""
        return read_rules(self.spark, self.folder)

    @cached_property
    def trips_of_a(self) -> DataFrame:
        """Operator a's trips."""
        return trips.trips_of_a(self.source("trips"), self.settings)

    @cached_property
    def trips(self) -> DataFrame:
        """Both operators' trips."""
        return trips.union_operator_trips(
            self.source("trips"), self.source("trips_b"), self.settings
        )

    @cached_property
    def trip_facts_of_a(self) -> DataFrame:
        """Operator a's trips as additive measures."""
        return trips.trip_facts(self.trips_of_a, self.settings)

    @cached_property
    def trip_facts(self) -> DataFrame:
        """Both operators' trips as additive measures."""
        return trips.trip_facts(self.trips, self.settings)

    @cached_property
    def deliveries(self) -> DataFrame:
        """The invoice rows of monitored deliveries."""
        return invoices.deliveries(self.source("invoices"), self.rules, self.settings)

    @cached_property
    def carrier_names(self) -> DataFrame:
        """One name per carrier code."""
        return invoices.carrier_names(self.source("invoices"))

    @cached_property
    def channels(self) -> DataFrame:
        """One sales channel per customer."""
        return customers.first_registrations(self.source("customer_registry")).drop(
            "row_no"
        )

    @cached_property
    def redelivery_incidents(self) -> DataFrame:
        """Both operators' home-state incidents with the redelivery motive."""
        return occurrences.redelivery_incidents(
            self.source("occurrences"), self.settings
        )

    @cached_property
    def departures_of_incidents(self) -> DataFrame:
        """A superset of the departures for invoices with redelivery incidents."""
        operator_invoices = invoices.filter_operator_invoices(
            self.source("invoices"), self.settings
        )
        return occurrences.candidate_departures(
            self.redelivery_incidents, operator_invoices
        )

    @cached_property
    def charged_incidents(self) -> DataFrame:
        """All redelivery incidents, with the carrier code that each is attributed to."""
        departures_df = self.departures_of_incidents
        return occurrences.with_carrier(
            self.redelivery_incidents, departures_df, self.settings
        )

    @cached_property
    def redeliveries(self) -> DataFrame:
        """The incidents that count as redeliveries."""
        self.require("occurrences", "invoices", "rule_lists")
        return occurrences.redeliveries(
            self.charged_incidents, self.carrier_names, self.rules
        )

    @cached_property
    def fleet(self) -> DataFrame:
        """Offered and used vehicles."""
        return fleet.fleet(self.source("fleet_offered"), self.source("fleet_used"))

    @cached_property
    def dedicated_orders(self) -> DataFrame:
        """Orders sent on dedicated vehicles."""
        return orders.parse_vehicle_orders(self.source("orders_dedicated"))

    @cached_property
    def planned_orders(self) -> DataFrame:
        """Orders planned for a vehicle."""
        return orders.parse_vehicle_orders(self.source("orders_planned"))

    @cached_property
    def pending_deliveries(self) -> DataFrame:
        """Deliveries not yet routed."""
        return orders.pending_deliveries(self.source("orders_pending"))

    @cached_property
    def manifests(self) -> DataFrame:
        """Dated manifest lines."""
        return manifests.manifests(self.source("manifests"))

    @cached_property
    def dated_invoices(self) -> DataFrame:
        """The normalised invoice export. Only the columns for volume reporting are required."""
        layout = INVOICES.demanding(volume.VOLUME_COLUMNS)
        return volume.dated_invoices(read_table(self.spark, self.folder, layout))

    @cached_property
    def volume(self) -> DataFrame:
        """Dated invoices, excluding internal transfers."""
        return self.dated_invoices.filter(~volume.is_internal(self.rules))
