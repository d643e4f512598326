"""Fleet utilisation reports: vehicles used versus vehicles offered by carriers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.functions.exact import status_badge, percent, meets_percent_threshold
from haulbook.functions.periods import ALL_PERIODS, is_all_periods, is_month
from haulbook.operators.rollup import (
    sum_by_keys,
    create_key_scaffold,
    explode_periods,
    explode_detail_and_total,
    merge_measures,
)
from haulbook.settings import Settings
from haulbook.staging.fleet import FLEET_COUNTS

DIMENSIONS = ("carrier", "vehicle")


def pre_aggregate(fleet: DataFrame) -> DataFrame:
    """Sum counts by day, carrier and vehicle type. Reports accept either this or the staged rows."""
    return sum_by_keys(fleet, ["day", *DIMENSIONS], FLEET_COUNTS)


def with_used_pct(counts: DataFrame) -> DataFrame:
    """Add ``used_pct``, vehicles used as a percentage of those offered. It may exceed 100."""
    return counts.withColumn("used_pct", percent("used", "offered", places=2))


def utilisation(fleet: DataFrame, settings: Settings) -> DataFrame:
    """Compute utilisation per period. Days without offers are omitted but count towards their month."""
    daily_counts = sum_by_keys(fleet, ["day"], FLEET_COUNTS)
    scaffold = create_key_scaffold(fleet.sparkSession, period=[ALL_PERIODS])
    period_counts = merge_measures(["period"], explode_periods(daily_counts), scaffold)
    reported_periods = period_counts.filter(F.expr("offered > 0") | is_all_periods())
    return with_used_pct(
        reported_periods.withColumn("unused", F.expr("offered - used"))
    ).withColumn(
        "on_target", meets_percent_threshold("used", "offered", settings.fleet_target)
    )


def _counts_by_dimension(fleet: DataFrame) -> DataFrame:
    """Sum counts per period for each carrier and each vehicle type with at least one offer.

    Monthly totals sum only the reported daily rows, so they exclude usage on days without an offer.
    The 'all' period includes that usage.
    """
    unpivoted = pre_aggregate(fleet).unpivot(
        ["day", *FLEET_COUNTS], list(DIMENSIONS), "dimension", "name"
    )
    daily_counts = sum_by_keys(
        unpivoted.filter("name IS NOT NULL"), ["dimension", "day", "name"], FLEET_COUNTS
    )
    period_rows = explode_periods(daily_counts).filter(
        F.expr("offered > 0") | is_all_periods()
    )
    return sum_by_keys(
        period_rows, ["dimension", "period", "name"], FLEET_COUNTS
    ).filter("offered > 0")


def summarize_by_grain(fleet: DataFrame) -> DataFrame:
    """Compute utilisation by carrier and by vehicle type, per day and overall."""
    return with_used_pct(_counts_by_dimension(fleet).filter(~is_month()))


def table_with_total(fleet: DataFrame, settings: Settings) -> DataFrame:
    """Build the fleet tables for each period, with status badges and a total of the reported rows."""
    detail_and_total_rows = explode_detail_and_total(
        _counts_by_dimension(fleet), "name"
    )
    table = with_used_pct(
        sum_by_keys(
            detail_and_total_rows,
            ["dimension", "period", "is_total", "name"],
            FLEET_COUNTS,
        )
    )
    used_pct = F.col("used_pct")
    badge = status_badge(
        used_pct >= settings.fleet_goal, used_pct >= settings.fleet_floor
    )
    return table.withColumn("badge", badge)
