"""Load, cost and occupancy of trips, by operator, distance band, route segment and vehicle type.

Every report takes ``staging.trips.trip_facts``, optionally pre-aggregated with ``condensed``.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.functions.exact import (
    status_badge,
    percent,
    ratio,
    meets_percent_threshold,
)
from haulbook.operators.execution import new_scratch_path
from haulbook.operators.rollup import (
    OPERATORS,
    sum_by_keys,
    create_key_scaffold,
    explode_options,
    explode_periods,
    explode_detail_and_total,
    union_by_name,
)
from haulbook.operators.rows import project
from haulbook.settings import Settings
from haulbook.sources.store import write_table
from haulbook.staging.trips import TRIP_MEASURES, TRIP_SUM_COLUMNS

log = logging.getLogger(__name__)

DISTANCE_BANDS = ("short", "long")
SEGMENTS = ("evening", "evening_tl", "fresh")
MAX_EXAMPLE_ROUTES = 20

# A scope is a subset of trips, defined by a fact column to filter on and the values to include.
_SCOPES = {
    "a": ("operator", ["a"]),
    "b": ("operator", ["b"]),
    "both": ("operator", ["a", "b"]),
    "short": ("km_band", ["short"]),
    "long": ("km_band", ["long"]),
    "evening": ("segment", ["evening", "evening_tl"]),
    "evening_tl": ("segment", ["evening_tl"]),
    "fresh": ("segment", ["fresh"]),
}


def condensed(facts: DataFrame) -> DataFrame:
    """Pre-aggregate facts to the finest grain any report needs, for jobs that build many reports."""
    return sum_by_keys(
        facts, ["operator", "day", "vehicle", "km_band", "segment"], TRIP_MEASURES
    )


def _explode_scopes(
    facts: DataFrame, scopes: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute partial sums and explode them to one row per matching ``scope``."""
    scope_columns = sorted({_SCOPES[scope][0] for scope in scopes})
    scope_labels = (F.when(F.col(_SCOPES[s][0]).isin(_SCOPES[s][1]), s) for s in scopes)
    partial_sums = sum_by_keys(facts, [*scope_columns, *by], TRIP_MEASURES)
    return partial_sums.withColumn("scope", F.explode(F.array(*scope_labels))).filter(
        "scope IS NOT NULL"
    )


def period_totals(facts: DataFrame, scopes: Sequence[str]) -> DataFrame:
    """Sum the trip measures for each scope and period that has trips."""
    period_rows = explode_periods(_explode_scopes(facts, scopes, ["day"]))
    return sum_by_keys(period_rows, ["scope", "period"], TRIP_MEASURES)


def _vehicle_totals(facts: DataFrame, scopes: Sequence[str]) -> DataFrame:
    """Compute ``period_totals`` by vehicle type and in total. Null types count only in the total."""
    period_rows = explode_periods(_explode_scopes(facts, scopes, ["day", "vehicle"]))
    vehicle_rows = explode_detail_and_total(period_rows, "vehicle").filter(
        "vehicle IS NOT NULL"
    )
    return sum_by_keys(
        vehicle_rows, ["scope", "period", "is_total", "vehicle"], TRIP_MEASURES
    )


def trip_ratios() -> dict[str, Column]:
    """Return the four trip ratio expressions. Ratios are computed from sums, never averaged."""
    return {
        "cost_per_kg": ratio("freight", "weight"),
        "occupancy_pct": percent("weight", "capacity"),
        "mean_stops": ratio("stops", "vehicles"),
        "mean_weight": ratio("weight", "vehicles"),
    }


def _summarize_scopes(
    facts: DataFrame, scopes: Sequence[str], scope_column: str
) -> DataFrame:
    totals = _vehicle_totals(facts, scopes).withColumnRenamed("scope", scope_column)
    return totals.drop("trips").withColumns(trip_ratios())


def summarize_by_operator(facts: DataFrame) -> DataFrame:
    """Compute sums and ratios per operator, period and vehicle type, with a total row per period."""
    return _summarize_scopes(facts, OPERATORS, "operator")


def summarize_by_distance_band(facts: DataFrame) -> DataFrame:
    """Compute sums and ratios for short and long trips per period and vehicle type."""
    return (
        _summarize_scopes(facts, DISTANCE_BANDS, "km_band")
        .filter("NOT is_total")
        .drop("is_total")
    )


def segment_grains(facts: DataFrame) -> DataFrame:
    """Summarize the evening, evening TL and fresh-goods routes, like ``summarize_by_operator``."""
    return _summarize_scopes(facts, SEGMENTS, "segment")


def warn_without_fresh_trips(
    trips: DataFrame, settings: Settings, path: str | None = None
) -> None:
    """Log a warning if no trip uses the fresh route, which usually means the route was renamed.

    Routes are free text and may have high cardinality, so the full list is written to ``path`` and
    the warning points to it.
    """
    if trips.filter(F.col("route") == settings.fresh_route).isEmpty():
        path = path or new_scratch_path(trips.sparkSession, "routes")
        routes = write_table(trips.select("route").dropna().distinct(), path)
        log.warning(
            "no trip has route %r; all %d routes found are listed in %s, among them %s",
            *(settings.fresh_route, routes.count(), path),
            [row.route for row in routes.orderBy("route").take(MAX_EXAMPLE_ROUTES)],
        )


def headline_sums() -> dict[str, Column]:
    """Return rounded KPI expressions for a row of sums. Ratios still use the unrounded sums."""
    return {
        "stops": F.expr("CAST(stops AS BIGINT)"),
        **{name: F.round(name, 2) for name in ("weight", "capacity", "freight")},
        "cost_per_kg": ratio("freight", "weight", places=4),
        "occupancy_pct": percent("weight", "capacity", places=2),
    }


def kpis(facts: DataFrame, settings: Settings) -> DataFrame:
    """Return overall KPIs and targets per operator and segment, zero-filling those without trips."""
    scopes = (*OPERATORS, *SEGMENTS)
    scope_rows = union_by_name(
        [
            _explode_scopes(facts, scopes, []),
            create_key_scaffold(facts.sparkSession, scope=scopes),
        ]
    )
    return project(
        sum_by_keys(scope_rows, ["scope"], TRIP_MEASURES),
        "scope",
        "trips",
        **headline_sums(),
        occupancy_target=F.lit(float(settings.occupancy_target)),
        cost_target=F.lit(settings.cost_target),
    )


def vehicle_table(facts: DataFrame, settings: Settings) -> DataFrame:
    """Build the vehicle table per scope and period. Totals exclude trips with no vehicle type."""
    totals = _vehicle_totals(facts.filter("vehicle IS NOT NULL"), list(_SCOPES))
    ratios = trip_ratios()
    return project(
        totals,
        "scope",
        "period",
        "is_total",
        "vehicle",
        "vehicles",
        **{
            name: ratios[name]
            for name in ("mean_stops", "mean_weight", "occupancy_pct", "cost_per_kg")
        },
        badge=status_badge(
            meets_percent_threshold("weight", "capacity", settings.occupancy_goal),
            meets_percent_threshold("weight", "capacity", settings.occupancy_floor),
        ),
    )


def compare_to_targets(totals: DataFrame, settings: Settings) -> DataFrame:
    """Compare occupancy and cost to targets at display precision: whole percent and cents per kg."""
    rounded = totals.withColumns(
        {
            "occupancy": percent("weight", "capacity", places=0).cast("bigint"),
            "cost_per_kg": ratio("freight", "weight", places=2),
        }
    )
    occupancy_delta = F.col("occupancy") - settings.occupancy_goal
    cost_delta = F.col("cost_per_kg") - settings.cost_target
    return rounded.withColumns(
        {
            "occupancy_delta": occupancy_delta,
            "occupancy_ok": occupancy_delta >= 0,
            "cost_delta": cost_delta,
            "cost_ok": cost_delta <= 0,
        }
    )


def target_status(facts: DataFrame, settings: Settings) -> DataFrame:
    """Compute the deviation from targets per period for each operator and the evening route."""
    return compare_to_targets(
        period_totals(facts, (*OPERATORS, "evening")), settings
    ).select(
        "scope",
        "period",
        "occupancy",
        "occupancy_delta",
        "occupancy_ok",
        "cost_per_kg",
        "cost_delta",
        "cost_ok",
    )


def shift_performance(facts: DataFrame, settings: Settings) -> DataFrame:
    """Compare operator a's evening and daytime shifts to targets. Inactive shifts get null status."""
    daily_totals = sum_by_keys(
        facts.filter("operator = 'a'"), ["day", "segment"], TRIP_SUM_COLUMNS
    )
    shift_rows = explode_options(
        explode_periods(daily_totals), "shift", ("evening", "daytime", "both")
    )
    in_shift = "shift IN ('both', IF(segment IN ('evening', 'evening_tl'), 'evening', 'daytime'))"
    shift_measures = project(
        shift_rows,
        "period",
        "shift",
        **{name: f"IF({in_shift}, {name}, 0)" for name in TRIP_SUM_COLUMNS},
    )
    with_target_status = compare_to_targets(
        sum_by_keys(shift_measures, ["period", "shift"], TRIP_SUM_COLUMNS), settings
    )
    has_capacity = F.expr("capacity > 0 OR shift = 'both'")
    has_weight = F.expr("weight > 0 OR shift = 'both'")
    return project(
        with_target_status,
        "period",
        "shift",
        "weight",
        "capacity",
        "freight",
        occupancy_pct=F.when(has_capacity, percent("weight", "capacity")),
        cost_per_kg=F.when(has_weight, ratio("freight", "weight")),
        occupancy_ok=F.when(has_capacity, F.col("occupancy_ok")),
        cost_ok=F.when(has_weight, F.col("cost_ok")),
    )
