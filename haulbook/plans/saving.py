"""Queries on cost savings from dedicated vehicles versus less-than-truckload (LTL) shipping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulbook.functions.exact import published
from haulbook.reports import saving
from haulbook.settings import DEFAULTS, Settings
from haulbook.staging.inputs import Inputs


def _load_manifest_lines(spark: SparkSession, folder: str) -> DataFrame:
    return saving.detail(Inputs(spark, folder).manifests)


def saving_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned manifest lines used by the savings report."""
    return published(_load_manifest_lines(spark, folder))


def saving_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute savings in total, per kg and as a share of quoted cost, by month and overall."""
    return published(saving.kpis(_load_manifest_lines(spark, folder)))


def saving_by_vehicle(spark: SparkSession, folder: str) -> DataFrame:
    """Compute savings or losses per vehicle type, by month and overall."""
    return published(saving.by_vehicle(_load_manifest_lines(spark, folder)))


def saving_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Compute savings or losses per destination to identify where LTL shipping is cheaper."""
    return published(saving.by_city(_load_manifest_lines(spark, folder)))


def saving_top_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 12 destinations by savings, per month and overall."""
    return published(
        saving.top_cities(saving.by_city(_load_manifest_lines(spark, folder)))
    )


def dedicated_break_even(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the break-even load per vehicle type and the losses on loads below it."""
    return published(
        saving.break_even(
            _load_manifest_lines(spark, folder), settings.break_even_step_kg
        )
    )
