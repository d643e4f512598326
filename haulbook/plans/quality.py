"""Data quality queries for the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulbook.functions.exact import published
from haulbook.operators.asof import asof_join_with_forward_fallback
from haulbook.operators.rollup import union_by_name
from haulbook.operators.rows import project
from haulbook.reports import quality
from haulbook.settings import DEFAULTS, Settings
from haulbook.staging.inputs import Inputs
from haulbook.staging.invoices import INVOICE_NO_FIRST_KEY
from haulbook.staging.occurrences import join_matches


def internal_customer_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the volume excluded for internal customers, and any missing from the exclusion list."""
    inputs = Inputs(spark, folder)
    return published(quality.internal_customers(inputs.dated_invoices, inputs.rules))


def dq_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Report suspect customer codes, carriers and states in the volume job's input."""
    inputs = Inputs(spark, folder)
    return quality.volume_issues(inputs.dated_invoices, inputs.rules)


def repeated_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate rows in the invoice export and how much they inflate weight and value."""
    return published(
        quality.repeated_invoices(Inputs(spark, folder).source("invoices"))
    )


def dq_redelivery(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the carrier attribution funnel for redelivery occurrences, including dropped rows."""
    inputs = Inputs(spark, folder, settings)
    return quality.attribution_funnel(
        inputs.charged_incidents, inputs.carrier_names, inputs.rules
    )


def departure_gaps(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the lag from departure to redelivery entry, including lags outside the match window."""
    inputs = Inputs(spark, folder, settings)
    incidents = inputs.redelivery_incidents
    nearest_departures = asof_join_with_forward_fallback(
        incidents, inputs.departures_of_incidents, INVOICE_NO_FIRST_KEY
    )
    matched = join_matches(incidents, nearest_departures)
    return quality.departure_gaps(matched, settings.departure_window_days)


def low_volume_source_days(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find days when a source is missing or has unusually few rows, which distorts the rates."""
    inputs = Inputs(spark, folder, settings)
    tables = {
        "invoices": inputs.deliveries,
        "occurrences": inputs.redelivery_incidents,
        "trips": inputs.trips,
    }
    operator_feeds = [
        project(df, "day", feed=f"'{name}_' || operator") for name, df in tables.items()
    ]
    fleet_feed = project(
        inputs.fleet, "day", feed="IF(offered > 0, 'fleet_offered', 'fleet_used')"
    )
    feed_names = [f"{name}_{operator}" for name in tables for operator in "ab"]
    return quality.low_volume_days(
        union_by_name([*operator_feeds, fleet_feed]),
        [*feed_names, "fleet_offered", "fleet_used"],
    )
