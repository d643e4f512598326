"""Queries on deliveries and redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulbook.functions.exact import published
from haulbook.operators.execution import materialize
from haulbook.reports import geography, plates, redeliveries
from haulbook.settings import DEFAULTS, Settings
from haulbook.staging.inputs import Inputs
from haulbook.staging.invoices import DELIVERY_KEY


def redelivery_rate(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute redeliveries as a share of deliveries per operator and period, with each day's month."""
    inputs = Inputs(spark, folder, settings)
    daily_counts = redeliveries.daily_deliveries(inputs.deliveries)
    return published(redeliveries.redelivery_rates(inputs.redeliveries, daily_counts))


def delivery_counts(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count deliveries by carrier and by sales channel (the redelivery rate denominators)."""
    inputs = Inputs(spark, folder, settings)
    distinct_deliveries = materialize(
        inputs.deliveries.select(*DELIVERY_KEY, "carrier").distinct()
    )
    return redeliveries.delivery_counts(
        redeliveries.count_by_day(distinct_deliveries, "carrier"),
        redeliveries.daily_channel_deliveries(distinct_deliveries, inputs.channels),
    )


def redelivery_by_carrier(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each carrier's redeliveries, deliveries and redelivery rate per operator and period."""
    inputs = Inputs(spark, folder, settings)
    daily_carrier_counts = redeliveries.daily_deliveries(inputs.deliveries, "carrier")
    return published(redeliveries.by_carrier(inputs.redeliveries, daily_carrier_counts))


def redelivery_by_reason(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the redelivery count and share for each stated reason, per operator and period."""
    return published(
        redeliveries.by_reason(Inputs(spark, folder, settings).redeliveries)
    )


def redelivery_by_carrier_reason(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count redeliveries by carrier and reason, per operator and period."""
    return redeliveries.by_carrier_reason(Inputs(spark, folder, settings).redeliveries)


def top_reasons(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """The eight leading redelivery reasons of each operator and period."""
    return redeliveries.top_reasons(redelivery_by_reason(spark, folder, settings))


def top_carrier_reasons(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top 50 (carrier, reason) pairs per operator and period."""
    return redeliveries.top_carrier_reasons(
        redelivery_by_carrier_reason(spark, folder, settings)
    )


def redelivery_weight_band(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate daily out-of-hours redeliveries into bands of total delivery weight."""
    inputs = Inputs(spark, folder, settings)
    return published(redeliveries.by_weight_band(inputs.redeliveries, settings))


def redelivery_by_channel(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute redelivery count, weight and rate by sales channel, with an out-of-hours breakdown."""
    inputs = Inputs(spark, folder, settings)
    daily_channel_counts = redeliveries.daily_channel_deliveries(
        inputs.deliveries, inputs.channels
    )
    return published(
        redeliveries.by_channel(
            inputs.redeliveries, daily_channel_counts, inputs.channels, settings
        )
    )


def plate_deliveries(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count daily deliveries for vehicles with at least one redelivery on any date."""
    inputs = Inputs(spark, folder, settings)
    daily_vehicle_counts = redeliveries.daily_deliveries(
        inputs.deliveries, *plates.VEHICLE_KEY
    )
    return plates.plate_deliveries(inputs.redeliveries, daily_vehicle_counts)


def redelivery_by_plate(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank vehicles and reasons by redelivery count and rate, per operator and period."""
    inputs = Inputs(spark, folder, settings)
    redelivery_rows = materialize(
        inputs.redeliveries.drop("invoice_no", "carrier_code", "weight")
    )
    daily_vehicle_counts = redeliveries.daily_deliveries(
        inputs.deliveries, *plates.VEHICLE_KEY
    )
    return plates.by_plate(
        redelivery_rows, plates.plate_deliveries(redelivery_rows, daily_vehicle_counts)
    )


def plate_filter_values(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the plate table's filter values: carriers with redeliveries per period, and their reasons."""
    return plates.filter_values(Inputs(spark, folder, settings).redeliveries)


def classify_location(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign a geographic block and named area to each delivery address in the home state."""
    inputs = Inputs(spark, folder, settings)
    return geography.classify_addresses(
        inputs.source("invoices"), inputs.rules, settings
    )


def geo_daily(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate each operator's daily deliveries, invoices and weight by capital zone or town."""
    inputs = Inputs(spark, folder, settings)
    return published(
        geography.daily_area_metrics(inputs.source("invoices"), inputs.rules, settings)
    )
