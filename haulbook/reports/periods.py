"""Period filter options for each report page, and the KPIs for each period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulbook.functions.exact import percent, ratio
from haulbook.functions.periods import (
    ALL_PERIODS,
    is_all_periods,
    is_day,
    month_key,
    period_day,
)
from haulbook.operators.execution import materialize
from haulbook.operators.rollup import (
    BOTH,
    OPERATORS,
    sum_by_keys,
    explode_options,
    merge_measures,
    union_by_name,
)
from haulbook.operators.rows import project
from haulbook.reports.redeliveries import VIEW_KEY, distinct_redeliveries
from haulbook.reports.trips import headline_sums, period_totals


def filter_period(report: DataFrame, period: str) -> DataFrame:
    """Filter a report to the given period: a day, a month or 'all'."""
    if "period" in report.columns:
        return report.filter(F.col("period") == period)
    if period == ALL_PERIODS:
        return report
    if "day" in report.columns:
        start_date = date.fromisoformat(f"{period}-01"[:10])
        end_date = (
            F.lit(start_date)
            if period == str(start_date)
            else F.last_day(F.lit(start_date))
        )
        return report.filter(F.col("day").between(start_date, end_date))
    return report.filter(F.col("month_key") == period)


def _trip_days(trip_facts: DataFrame, scopes: tuple[str, ...]) -> DataFrame:
    return (
        period_totals(trip_facts, scopes)
        .filter(is_day())
        .withColumn("day", period_day())
    )


def available_days(
    trip_facts: DataFrame, redeliveries: DataFrame, fleet: DataFrame
) -> DataFrame:
    """List the days with data for each subject.

    The latest day overall and in each month are flagged, as report pages default to them.
    """
    daily_trips = _trip_days(trip_facts, (BOTH, "evening", "fresh"))
    subject_days = [
        project(
            daily_trips, subject=f"IF(scope = '{BOTH}', 'trips', scope)", day="day"
        ),
        project(redeliveries, subject="'redeliveries'", day="day"),
        project(fleet.filter("offered > 0"), subject="'fleet'", day="day"),
    ]
    days = union_by_name(subject_days).distinct().withColumn("month_key", month_key())
    latest_day = F.max("day").over(Window.partitionBy("subject"))
    latest_day_in_month = F.max("day").over(Window.partitionBy("subject", "month_key"))
    return project(
        days.withColumn("latest", latest_day),
        "subject",
        "day",
        "month_key",
        is_month_latest=F.col("day") == latest_day_in_month,
        is_latest="day = latest",
    )


def kpis(
    trip_facts: DataFrame, redelivery_counts: DataFrame, utilisation: DataFrame
) -> DataFrame:
    """Return one KPI row per operator and period, for periods with data on any report page.

    An operator with no trips in a period falls back to its overall trip metrics, flagged by
    ``is_fallback``. Redelivery and fleet metrics never fall back.
    """
    metrics = materialize(
        merge_measures(
            VIEW_KEY,
            period_totals(trip_facts, OPERATORS).withColumnRenamed("scope", "operator"),
            redelivery_counts.select(*VIEW_KEY, "redeliveries", "deliveries"),
            explode_options(
                utilisation.select("period", "offered", "used"), "operator", OPERATORS
            ),
        )
    )
    is_selectable = (
        F.expr("trips > 0 OR redeliveries > 0 OR offered > 0") | is_all_periods()
    )
    selectable_periods = metrics.filter(
        (F.col("operator") == BOTH) & is_selectable
    ).select("period")
    operator_periods = (
        explode_options(selectable_periods, "operator", OPERATORS)
        .join(metrics, list(VIEW_KEY), "left")
        .fillna(0)
    )

    overall_metrics = metrics.filter(is_all_periods()).withColumns(
        {"vehicles": F.col("trips"), **headline_sums()}
    )
    overall_lookup = project(overall_metrics, "operator", overall="struct(*)")
    period_exprs = {
        "stops": F.col("stops"),
        "weight": F.col("weight"),
        "occupancy_pct": percent("weight", "capacity"),
        "cost_per_kg": ratio("freight", "weight"),
    }
    uses_overall = F.expr("trips = 0") | is_all_periods()
    kpi_exprs = {
        name: F.when(uses_overall, F.expr(f"double(overall.{name})")).otherwise(
            period_expr
        )
        for name, period_expr in period_exprs.items()
    }
    return project(
        operator_periods.join(F.broadcast(overall_lookup), "operator"),
        *VIEW_KEY,
        is_fallback=uses_overall & ~is_all_periods(),
        vehicles=F.when(uses_overall, F.col("overall.vehicles")).otherwise(
            F.col("vehicles")
        ),
        **kpi_exprs,
        **{name: name for name in ("redeliveries", "deliveries", "offered", "used")},
    )


def day_series(
    trip_facts: DataFrame, redeliveries: DataFrame, utilisation: DataFrame
) -> DataFrame:
    """Build the daily time series for each chart. Missing days are not filled in."""
    cost_series = project(
        _trip_days(trip_facts, (BOTH, "evening")),
        series=f"IF(scope = '{BOTH}', 'cost_per_kg', 'evening_cost_per_kg')",
        day="day",
        figure=ratio("freight", "weight"),
    )
    deduplicated_redeliveries = distinct_redeliveries(redeliveries).filter(
        F.col("operator") == BOTH
    )
    daily_redeliveries = sum_by_keys(
        deduplicated_redeliveries, ["day"], ["redeliveries"]
    )
    redelivery_series = project(
        daily_redeliveries, "day", series="'redeliveries'", figure="redeliveries"
    )
    daily_fleet_counts = project(
        utilisation.filter(is_day()),
        day=period_day(),
        fleet_offered="offered",
        fleet_used="used",
    )
    series = union_by_name(
        [
            cost_series,
            redelivery_series,
            daily_fleet_counts.unpivot("day", None, "series", "figure"),
        ]
    )
    return project(series, "series", "day", month_key=month_key(), figure="figure")
