"""Monthly reports for meetings: the carrier scorecard, the target review and the fresh routes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulbook.functions.exact import narrow_decimal, percent, published, ratio
from haulbook.functions.periods import is_day, is_month, month_key
from haulbook.operators.rollup import (
    BOTH,
    OPERATORS,
    TOTAL,
    sum_by_keys,
    explode_month_and_all,
    merge_measures,
    union_by_name,
)
from haulbook.operators.rows import aliased, project
from haulbook.reports import redeliveries, trips
from haulbook.settings import Settings
from haulbook.staging.fleet import FLEET_COUNTS


def _previous_month_value(metric: str, partition_keys: Sequence[str]) -> Column:
    """Return ``metric`` for the same keys in the previous calendar month, or null if absent."""
    month_index = F.expr("12 * int(left(month_key, 4)) + int(right(month_key, 2))")
    return F.max(metric).over(
        Window.partitionBy(*partition_keys).orderBy(month_index).rangeBetween(-1, -1)
    )


def _with_month_key(daily_df: DataFrame) -> DataFrame:
    return daily_df.withColumn("month_key", month_key()).drop("day")


def carrier_scorecard(
    redeliveries_df: DataFrame, deliveries_df: DataFrame, fleet_df: DataFrame
) -> DataFrame:
    """Rank each month's carriers by ascending redelivery rate, with both operators combined."""
    group_keys = ["month_key", "carrier"]

    def deduplicate_redeliveries(df: DataFrame, *by: str) -> DataFrame:
        deduplicated = redeliveries.distinct_redeliveries(df, *by).filter(
            F.col("operator") == BOTH
        )
        return _with_month_key(deduplicated.drop("operator"))

    counts = merge_measures(
        group_keys,
        _with_month_key(
            redeliveries.daily_deliveries(deliveries_df, "carrier").drop("operator")
        ),
        deduplicate_redeliveries(redeliveries_df, "carrier"),
        _with_month_key(fleet_df.select("day", "carrier", *FLEET_COUNTS)),
    ).filter("deliveries > 0 AND carrier IS NOT NULL")
    with_reason = deduplicate_redeliveries(
        redeliveries_df.filter("reason IS NOT NULL"), "carrier", "reason"
    )
    top_reasons = (
        sum_by_keys(with_reason, [*group_keys, "reason"], ["redeliveries"])
        .groupBy(*group_keys)
        .agg(*aliased(top_reason="min_by(reason, struct(-redeliveries, reason))"))
    )
    rates = counts.join(top_reasons, group_keys, "left").withColumn(
        "redelivery_pct", percent("redeliveries", "deliveries")
    )
    # Each month has one row per monitored carrier name, so a window partition fits in one task.
    rank_window = Window.partitionBy("month_key").orderBy("redelivery_pct")
    return rates.select(
        *group_keys,
        "deliveries",
        "redeliveries",
        "redelivery_pct",
        _previous_month_value("redelivery_pct", ["carrier"]).alias("previous_pct"),
        "top_reason",
        *FLEET_COUNTS,
        F.rank().over(rank_window).alias("position"),
    )


def target_review(
    trip_facts: DataFrame,
    redelivery_counts: DataFrame,
    channel_report: DataFrame,
    weight_band_report: DataFrame,
    geography_report: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Build each operator's monthly review in long format, with one row per section and item.

    Uses the redelivery counts and the channel, weight band and geography reports. ``figure`` is
    the occupancy, cost per kg or redelivery rate in the corresponding sections, and otherwise the
    item's share of its section. ``quantity`` is the underlying count of vehicles, redeliveries or
    deliveries. Targets are compared with the rounded display value. Geography has no 'both' rows
    because its operators overlap.
    """
    sections = [
        *_trip_sections(trip_facts, settings),
        _rate_section("redelivery", redelivery_counts, F.lit(TOTAL)),
        _rate_section("redelivery_by_channel", channel_report, F.col("channel")),
        _share_section(
            "out_of_hours_by_band", weight_band_report, "band", "redeliveries"
        ),
        _share_section("deliveries_by_block", geography_report, "block", "deliveries"),
    ]
    # Cast to output types first: a union of max-precision decimals rounds to the smallest scale.
    combined = union_by_name(map(published, sections))
    previous_value = _previous_month_value("figure", ["operator", "section", "item"])
    return combined.withColumn("previous_figure", previous_value).select(
        "operator",
        "month_key",
        "section",
        "item",
        "quantity",
        "weight",
        "figure",
        "previous_figure",
        "target",
        "on_target",
    )


def _trip_sections(trip_facts: DataFrame, settings: Settings) -> list[DataFrame]:
    monthly_totals = trips.period_totals(trip_facts, OPERATORS).filter(is_month())
    with_target_status = trips.compare_to_targets(monthly_totals, settings)
    sections = {
        "occupancy": (
            percent("weight", "capacity"),
            settings.occupancy_goal,
            "occupancy_ok",
        ),
        "cost_per_kg": (ratio("freight", "weight"), settings.cost_target, "cost_ok"),
    }
    return [
        project(
            with_target_status,
            "weight",
            operator="scope",
            month_key="period",
            section=F.lit(section),
            item=F.lit(TOTAL),
            quantity="vehicles",
            figure=metric,
            target=F.lit(float(target)),
            on_target=status_column,
        )
        for section, (metric, target, status_column) in sections.items()
    ]


def _rate_section(section: str, rates: DataFrame, item: Column) -> DataFrame:
    return rates.filter(is_month()).withColumns(
        {
            "month_key": F.col("period"),
            "section": F.lit(section),
            "item": item,
            "quantity": F.col("redeliveries"),
            "figure": percent("redeliveries", "deliveries"),
        }
    )


def _share_section(
    section: str, daily_df: DataFrame, item_column: str, quantity_column: str
) -> DataFrame:
    items = project(
        daily_df,
        "operator",
        "weight",
        month_key=month_key(),
        item=item_column,
        quantity=quantity_column,
    )
    monthly_totals = sum_by_keys(
        items, ["operator", "month_key", "item"], ["quantity", "weight"]
    )
    section_total = F.sum("quantity").over(Window.partitionBy("operator", "month_key"))
    return monthly_totals.withColumn("whole", section_total).withColumns(
        {"section": F.lit(section), "figure": percent("quantity", "whole")}
    )


def fresh_routes(trip_facts: DataFrame, settings: Settings) -> DataFrame:
    """Compare the fresh-goods routes with operator a's other routes, by month and overall.

    ``excess_freight`` is the freight paid above the cost target for the weight carried.
    """
    daily_totals = trips.period_totals(trip_facts, ("a", "fresh")).filter(is_day())
    is_fresh = "scope = 'fresh'"
    sum_columns = ("weight", "capacity", "freight")
    measures = {
        "days": f"IF({is_fresh}, 1, 0)",
        "days_on_occupancy": f"IF({is_fresh} AND occupancy_ok, 1, 0)",
        "days_on_cost": f"IF({is_fresh} AND cost_ok, 1, 0)",
        **{
            name: f"IF({is_fresh}, {name}, 0)"
            for name in ("trips", "stops", *sum_columns)
        },
        **{f"other_{name}": f"IF({is_fresh}, -{name}, {name})" for name in sum_columns},
    }
    daily_measures = project(
        trips.compare_to_targets(daily_totals, settings),
        month_key="left(period, 7)",
        **measures,
    )
    period_totals = sum_by_keys(
        explode_month_and_all(daily_measures), ["period"], list(measures)
    ).filter("days > 0")
    return project(
        period_totals,
        "period",
        "days",
        "trips",
        "stops",
        "weight",
        "freight",
        weight_share_pct=percent(
            "weight", f"{narrow_decimal('weight')} + {narrow_decimal('other_weight')}"
        ),
        mean_stops=ratio("stops", "trips"),
        occupancy_pct=percent("weight", "capacity"),
        other_occupancy_pct=percent("other_weight", "other_capacity"),
        days_on_occupancy="days_on_occupancy",
        cost_per_kg=ratio("freight", "weight"),
        other_cost_per_kg=ratio("other_freight", "other_weight"),
        days_on_cost="days_on_cost",
        excess_freight=f"{narrow_decimal('freight')} - {narrow_decimal('weight')} * {settings.cost_target}BD",
    )
