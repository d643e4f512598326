"""Queries that combine several subject areas for overview pages and review meetings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulbook.functions.exact import published
from haulbook.operators.execution import materialize, materialize_all
from haulbook.reports import fleet, geography, periods, redeliveries, reviews
from haulbook.settings import DEFAULTS, Settings
from haulbook.staging.fleet import parse_vehicles
from haulbook.staging.inputs import Inputs
from haulbook.staging.invoices import DELIVERY_KEY


def available_periods(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the days and months available on each report page, and its default period."""
    inputs = Inputs(spark, folder, settings)
    offered = parse_vehicles(inputs.source("fleet_offered"), "offered")
    return periods.available_days(inputs.trip_facts, inputs.redeliveries, offered)


def period_kpis(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row of trip, redelivery and fleet KPIs per selectable operator and period."""
    inputs = Inputs(spark, folder, settings)
    daily_deliveries = redeliveries.daily_deliveries(inputs.deliveries)
    counts = redeliveries.counts(inputs.redeliveries, daily_deliveries)
    utilisation = fleet.utilisation(inputs.fleet, settings)
    return published(periods.kpis(inputs.trip_facts, counts, utilisation))


def carrier_scorecard(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a monthly carrier scorecard: redelivery rate, trend, rank, top reason and fleet use."""
    inputs = Inputs(spark, folder, settings)
    failed_deliveries = materialize(
        inputs.redeliveries.drop("invoice_no", "plate", "weight")
    )
    return reviews.carrier_scorecard(failed_deliveries, inputs.deliveries, inputs.fleet)


def target_review_report(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the monthly target review per operator: occupancy, cost, redeliveries and geography."""
    inputs = Inputs(spark, folder, settings).require(
        "trips", "trips_b", "invoices", "occurrences", "customer_registry", "rule_lists"
    )
    failed_deliveries, daily_by_channel, area_deliveries = materialize_all(
        inputs.redeliveries.select(*DELIVERY_KEY, "reason", "weight"),
        redeliveries.daily_channel_deliveries(inputs.deliveries, inputs.channels),
        geography.area_deliveries(inputs.source("invoices"), inputs.rules, settings),
    )
    return reviews.target_review(
        inputs.trip_facts,
        redeliveries.counts(failed_deliveries, daily_by_channel),
        redeliveries.by_channel(
            failed_deliveries, daily_by_channel, inputs.channels, settings
        ),
        redeliveries.by_weight_band(failed_deliveries, settings),
        area_deliveries,
        settings,
    )


def fresh_route_executive_report(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare fresh-goods routes with the targets and the other routes, by month and overall."""
    facts = Inputs(spark, folder, settings).trip_facts_of_a
    return published(reviews.fresh_routes(facts, settings))
