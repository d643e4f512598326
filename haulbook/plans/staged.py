"""Queries that expose the cleaned staging tables used by the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulbook.functions.exact import published
from haulbook.operators.execution import materialize
from haulbook.operators.rollup import union_by_name
from haulbook.settings import DEFAULTS, Settings
from haulbook.staging import invoices, occurrences, volume
from haulbook.staging.customers import join_channel_skewed
from haulbook.staging.inputs import Inputs


def _with_channel_before_weight(rows: DataFrame, channels: DataFrame) -> DataFrame:
    leading_columns = [name for name in rows.columns if name != "weight"]
    return join_channel_skewed(rows, channels).select(
        *leading_columns, "channel", "weight"
    )


def stage_trips(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Combine both operators' dated trips into one typed table, with operator a's loads scaled."""
    return published(Inputs(spark, folder, settings).trips)


def stage_deliveries(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return invoice rows for each operator's monitored deliveries, with plate and sales channel."""
    inputs = Inputs(spark, folder, settings)
    return published(_with_channel_before_weight(inputs.deliveries, inputs.channels))


def carrier_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each carrier code to the first name listed for it in the invoice export."""
    return Inputs(spark, folder).carrier_names


def customer_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Map each customer code to the sales channel in its first registry row."""
    return Inputs(spark, folder).channels


def departures_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate departures to one row per invoice and day."""
    return invoices.departures(Inputs(spark, folder).source("invoices"))


def asof_departure(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """As-of join each occurrence to its invoice's nearest earlier departure for carrier and plate."""
    inputs = Inputs(spark, folder, settings)
    incidents = occurrences.parse_incidents(inputs.source("occurrences"))
    candidate_departures = occurrences.candidate_departures(
        incidents, inputs.source("invoices")
    )
    matched = occurrences.with_departure(incidents, candidate_departures, settings)
    return matched.select(
        *occurrences.OCCURRENCE_KEY, "gap_days", "carrier_code", "plate"
    )


def redelivery_base(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return occurrences classified as redeliveries, with their carrier, plate and channel."""
    inputs = Inputs(spark, folder, settings)
    return published(
        _with_channel_before_weight(materialize(inputs.redeliveries), inputs.channels)
    )


def stage_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dated vehicle rows from both fleet sheets, each counted as offered or used."""
    return Inputs(spark, folder).fleet


def stage_vehicle_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Union dedicated and planned orders, with date formats and car numbers normalised."""
    inputs = Inputs(spark, folder)
    sheets = {"dedicated": inputs.dedicated_orders, "planned": inputs.planned_orders}
    tagged_orders = (
        rows.selectExpr(f"'{sheet}' AS sheet", "*") for sheet, rows in sheets.items()
    )
    return published(union_by_name(tagged_orders))


def stage_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise dated invoice rows for national reporting, excluding internal transfers."""
    inputs = Inputs(spark, folder)
    volume_rows = volume.volume(inputs.source("invoices"), inputs.rules, "row_no")
    return published(volume_rows.drop("invoices"))
