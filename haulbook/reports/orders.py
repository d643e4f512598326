"""Dedicated loads and the backlog of planned and pending deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from haulbook.functions.exact import narrow_decimal
from haulbook.functions.periods import ALL_PERIODS
from haulbook.operators.rollup import (
    BOTH,
    OPERATORS,
    sum_by_keys,
    create_key_scaffold,
    explode_options,
    explode_periods,
    merge_measures,
)
from haulbook.operators.rows import aliased, project
from haulbook.reports.trips import period_totals

# Car numbers reset daily, so (day, car) identifies a vehicle. The delivery key adds the customer.
DELIVERY_KEY = ("day", "car", "customer_name")


def dedicated_loads(orders: DataFrame) -> DataFrame:
    """Aggregate weight, vehicles and deliveries per period with orders, always including 'all'."""
    deliveries = sum_by_keys(orders, DELIVERY_KEY, ["weight"])
    daily_totals = deliveries.groupBy("day").agg(
        *aliased(
            weight="sum(weight)", vehicles="count(DISTINCT car)", deliveries="count(*)"
        )
    )
    scaffold = create_key_scaffold(orders.sparkSession, period=[ALL_PERIODS])
    totals_by_period = merge_measures(
        ["period"], explode_periods(daily_totals), scaffold
    )
    return totals_by_period.selectExpr(
        "period", "round(weight, 2) AS weight", "vehicles", "deliveries"
    )


def shared_and_dedicated(trip_facts: DataFrame, loads: DataFrame) -> DataFrame:
    """Combine shared trip totals with ``dedicated_loads`` per operator and period.

    Dedicated loads belong to operator a, so the dedicated columns are null for operator b.
    For the 'all' period, shared metrics match the overall trip totals, including trips without an id.
    """
    is_overall = f"period = '{ALL_PERIODS}'"
    shared = project(
        period_totals(trip_facts, OPERATORS),
        "period",
        operator="scope",
        shared_vehicles=f"IF({is_overall}, trips, vehicles)",
        shared_deliveries=f"IF({is_overall}, CAST(stops AS BIGINT), stops)",
        shared_weight=f"IF({is_overall}, {narrow_decimal('round(weight, 2)')}, {narrow_decimal('weight')})",
    )
    measure_columns = ("vehicles", "deliveries", "weight")
    dedicated = loads.withColumnsRenamed(
        {name: f"dedicated_{name}" for name in measure_columns}
    )
    combined = merge_measures(
        ["operator", "period"],
        shared,
        explode_options(dedicated, "operator", ("a", BOTH)),
        create_key_scaffold(
            loads.sparkSession, operator=OPERATORS, period=[ALL_PERIODS]
        ),
    )
    return combined.selectExpr(
        "operator",
        "period",
        "shared_vehicles",
        "IF(operator = 'b', NULL, dedicated_vehicles) AS dedicated_vehicles",
        "shared_vehicles + dedicated_vehicles AS total_vehicles",
        "shared_deliveries",
        "IF(operator = 'b', NULL, dedicated_deliveries) AS dedicated_deliveries",
        "shared_deliveries + dedicated_deliveries AS total_deliveries",
        "shared_weight",
        "IF(operator = 'b', NULL, dedicated_weight) AS dedicated_weight",
        f"{narrow_decimal('shared_weight')} + {narrow_decimal('dedicated_weight')} AS total_weight",
    )


def planned_deliveries(orders: DataFrame) -> DataFrame:
    """Aggregate orders to one row per planned delivery, using the first order's city and state."""
    return orders.groupBy(*DELIVERY_KEY).agg(
        *aliased(
            city="min_by(city, row_no)",
            uf="min_by(uf, row_no)",
            weight="round(sum(weight), 2)",
        )
    )


def backlog_totals(planned: DataFrame, pending: DataFrame) -> DataFrame:
    """Count deliveries and sum weight by status (planned or pending). Always returns two rows."""
    backlog_by_status = {"planned": planned, "pending": pending}
    tagged_deliveries = (
        project(df, status=f"'{status}'", deliveries="1L", weight="weight")
        for status, df in backlog_by_status.items()
    )
    return merge_measures(
        ["status"],
        *tagged_deliveries,
        create_key_scaffold(planned.sparkSession, status=list(backlog_by_status)),
    )
