"""Queries on trips, dedicated loads and the backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulbook.functions.exact import published
from haulbook.reports import orders, trips
from haulbook.settings import DEFAULTS, Settings
from haulbook.staging.inputs import Inputs


def trip_kpis(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare overall load, cost and occupancy with their targets, per operator and route segment."""
    return published(trips.kpis(Inputs(spark, folder, settings).trip_facts, settings))


def trip_grains(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute trip totals, cost per kg and occupancy by operator, period and vehicle type."""
    return published(
        trips.summarize_by_operator(Inputs(spark, folder, settings).trip_facts)
    )


def km_band_grains(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare short- and long-distance trips by period and vehicle type."""
    return published(
        trips.summarize_by_distance_band(
            Inputs(spark, folder, settings).trip_facts_of_a
        )
    )


def segment_grains(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate trips on evening, evening TL and fresh-goods routes by period and vehicle type."""
    inputs = Inputs(spark, folder, settings)
    trips.warn_without_fresh_trips(inputs.trips_of_a, settings)
    return published(trips.segment_grains(inputs.trip_facts_of_a))


def vehicle_table_with_total(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the vehicle table for each view and period, with occupancy badges and a total row."""
    return published(
        trips.vehicle_table(Inputs(spark, folder, settings).trip_facts, settings)
    )


def shift_performance(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate operator a's evening and daytime shifts against the targets for each period."""
    trip_facts = Inputs(spark, folder, settings).trip_facts_of_a
    return published(trips.shift_performance(trip_facts, settings))


def target_status(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the deviation of occupancy and cost per kg from their targets for each period."""
    return published(
        trips.target_status(Inputs(spark, folder, settings).trip_facts, settings)
    )


def dedicated_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the weight, vehicles and deliveries of dedicated loads per period."""
    return published(orders.dedicated_loads(Inputs(spark, folder).dedicated_orders))


def kpi_shared_dedicated(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute total vehicles, deliveries and weight per period, split into shared and dedicated."""
    inputs = Inputs(spark, folder, settings)
    loads = orders.dedicated_loads(inputs.dedicated_orders)
    return published(orders.shared_and_dedicated(inputs.trip_facts, loads))


def planned_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate planned orders to one row per delivery."""
    return published(orders.planned_deliveries(Inputs(spark, folder).planned_orders))


def pending_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return unrouted deliveries, with Brazilian-format weights parsed and footer rows dropped."""
    return published(Inputs(spark, folder).pending_deliveries)


def backlog_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the delivery count and total weight for the planned and pending backlogs."""
    inputs = Inputs(spark, folder)
    planned = orders.planned_deliveries(inputs.planned_orders)
    return published(orders.backlog_totals(planned, inputs.pending_deliveries))
