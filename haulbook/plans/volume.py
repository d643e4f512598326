"""Queries on national volume and the volume cube's dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulbook.functions.exact import published
from haulbook.reports import cube, volume
from haulbook.staging.inputs import Inputs


def volume_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Build the cube's customer location dimension, with regions and dense ids."""
    inputs = Inputs(spark, folder)
    return cube.locations(inputs.volume, inputs.rules)


def volume_carriers(spark: SparkSession, folder: str) -> DataFrame:
    """Build the carrier dimension, with dense ids and labels that disambiguate same-name branches."""
    return cube.carriers(Inputs(spark, folder).volume)


def volume_dictionaries(spark: SparkSession, folder: str) -> DataFrame:
    """Build sorted dictionaries that map the cube's text values to integer codes."""
    inputs = Inputs(spark, folder)
    return cube.dictionaries(inputs.volume, inputs.rules)


def volume_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate national invoices, deliveries, weight and value by company and period."""
    return published(volume.by_company(Inputs(spark, folder).volume))


def volume_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each carrier's national volume and share of total weight, by month and overall."""
    return published(volume.by_carrier(Inputs(spark, folder).volume))


def volume_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each customer's national volume and share of total weight, by month and overall."""
    return published(volume.by_customer(Inputs(spark, folder).volume))


def volume_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate national volume at region, state and town level, by month and overall."""
    inputs = Inputs(spark, folder)
    return published(volume.by_region(inputs.volume, inputs.rules))
