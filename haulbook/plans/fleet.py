"""Fleet utilisation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulbook.functions.exact import published
from haulbook.reports import fleet
from haulbook.settings import DEFAULTS, Settings
from haulbook.staging.inputs import Inputs


def fleet_utilisation(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return offered, used and idle vehicle counts per period, compared with the target."""
    return published(fleet.utilisation(Inputs(spark, folder).fleet, settings))


def fleet_grains(spark: SparkSession, folder: str) -> DataFrame:
    """Compare offered and used vehicles by carrier and by vehicle type, per day and overall."""
    return published(fleet.summarize_by_grain(Inputs(spark, folder).fleet))


def fleet_table_with_total(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the fleet tables for each period, with badges and a total row."""
    return published(fleet.table_with_total(Inputs(spark, folder).fleet, settings))
