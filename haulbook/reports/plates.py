"""Redeliveries by vehicle, to identify the plates that drive a carrier's redelivery rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulbook.functions.exact import percent
from haulbook.functions.text import portuguese_sort_key
from haulbook.operators.execution import materialize
from haulbook.operators.joins import join_lookups
from haulbook.operators.ranking import number_within
from haulbook.operators.rollup import OPERATORS, sum_by_keys, explode_periods
from haulbook.operators.rows import project
from haulbook.reports.redeliveries import VIEW_KEY, explode_views
from haulbook.staging.invoices import DELIVERY_KEY

VEHICLE_KEY = ("carrier", "plate")


def plate_deliveries(redeliveries: DataFrame, daily_by_vehicle: DataFrame) -> DataFrame:
    """Filter daily deliveries by ``VEHICLE_KEY`` to vehicles with a redelivery that has a reason.

    Deliveries are aggregated before the join, so a high-volume plate adds only one row per day.
    """
    join_keys = ["plate", "carrier", "operator"]
    redelivery_vehicles = (
        redeliveries.filter("reason IS NOT NULL").select(*join_keys).distinct()
    )
    matched = daily_by_vehicle.join(redelivery_vehicles, join_keys, "left_semi")
    return matched.select("operator", "day", *VEHICLE_KEY, "deliveries")


def by_plate(redeliveries: DataFrame, daily_by_plate: DataFrame) -> DataFrame:
    """Rank (vehicle, reason) pairs within each view by redelivery count, then by rate.

    ``daily_by_plate`` is the output of ``plate_deliveries``. Unlike in other reports, operator
    'both' is the sum of a and b, and the rate is null for a vehicle without deliveries.
    """
    group_keys = [*VEHICLE_KEY, "reason"]
    join_keys = ["plate", "period", "carrier"]
    deduplicated = (
        redeliveries.filter("reason IS NOT NULL")
        .select(*DELIVERY_KEY, *group_keys)
        .distinct()
    )
    exploded = explode_views(
        project(deduplicated, "operator", "day", *group_keys, redeliveries="1L")
    )
    redelivery_counts = materialize(
        sum_by_keys(exploded, [*VIEW_KEY, *group_keys], ["redeliveries"])
    )

    # Pivot the operators into columns to halve the fan-out of the much larger deliveries table.
    operator_columns = {
        f"of_{name}": f"IF('{name}' IN (operator, 'both'), deliveries, 0)"
        for name in OPERATORS
    }
    delivery_counts = sum_by_keys(
        explode_periods(
            project(daily_by_plate, "day", *VEHICLE_KEY, **operator_columns)
        ),
        join_keys,
        list(operator_columns),
    )
    deliveries_expr = (
        "CASE operator WHEN 'a' THEN of_a WHEN 'b' THEN of_b ELSE of_both END"
    )
    rates = project(
        join_lookups(redelivery_counts, (delivery_counts, join_keys)),
        *redelivery_counts.columns,
        deliveries=f"coalesce({deliveries_expr}, 0)",
    ).withColumn("redelivery_pct", percent("redeliveries", "deliveries", or_null=True))
    sort_order = [
        F.desc("redeliveries"),
        F.desc_nulls_last("redelivery_pct"),
        *group_keys,
    ]
    return number_within(materialize(rates), VIEW_KEY, sort_order, "position", first=1)


def filter_values(redeliveries: DataFrame) -> DataFrame:
    """List each view's carriers and their reasons alphabetically, for the plate table's filters."""
    with_reason = redeliveries.filter("reason IS NOT NULL").select(
        "operator", "day", "carrier", "reason"
    )
    options = explode_views(with_reason.distinct()).distinct()
    carriers = options.groupBy(*VIEW_KEY, "carrier").agg(
        F.sort_array(F.collect_list(portuguese_sort_key("reason"))).alias("sorted")
    )
    # Each window partition is bounded by the number of monitored carriers in the rules.
    carrier_window = Window.partitionBy(*VIEW_KEY).orderBy(
        portuguese_sort_key("carrier")
    )
    return project(
        carriers,
        *VIEW_KEY,
        "carrier",
        position=F.row_number().over(carrier_window),
        reasons="sorted.text",
    )
