"""Redelivery counts and rates by operator, period, carrier, reason, channel and weight.

A redelivery is a distinct (day, customer) pair, so operator 'both' deduplicates pairs across
operators. A delivery is a distinct (operator, day, customer) triple, so for deliveries 'both' is
the sum of a and b. Both keys include the day, so exact distinct counts are computed per day and
summed for longer periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulbook.functions.exact import percent, ratio
from haulbook.functions.periods import ALL_PERIODS, is_day
from haulbook.operators.ranking import top_per_group
from haulbook.operators.rollup import (
    OPERATORS,
    sum_by_keys,
    create_key_scaffold,
    explode_periods,
    explode_operator_and_both,
    merge_measures,
    with_group_aggregate,
)
from haulbook.operators.rows import aliased, project
from haulbook.settings import Settings
from haulbook.staging.customers import join_channel_daily
from haulbook.staging.invoices import DELIVERY_KEY

VIEW_KEY = ("operator", "period")
TOP_REASONS = 8
TOP_CARRIER_REASONS = 50


def distinct_redeliveries(redeliveries: DataFrame, *by: str) -> DataFrame:
    """Deduplicate redeliveries per operator (including 'both') and ``by``, each with a count of 1."""
    deduplicated = explode_operator_and_both(
        redeliveries.select(*DELIVERY_KEY, *by)
    ).distinct()
    return project(deduplicated, "operator", "day", *by, redeliveries="1L")


def daily_deliveries(deliveries: DataFrame, *by: str) -> DataFrame:
    """Count distinct deliveries per operator ('a' and 'b' only), day and the ``by`` columns."""
    return count_by_day(deliveries.select(*DELIVERY_KEY, *by).distinct(), *by)


def daily_channel_deliveries(deliveries: DataFrame, channels: DataFrame) -> DataFrame:
    """Count daily deliveries by channel. Each customer has one channel, so counts are additive."""
    deduplicated = deliveries.select(*DELIVERY_KEY).distinct()
    return count_by_day(join_channel_daily(deduplicated, channels), "channel")


def count_by_day(distinct_deliveries: DataFrame, *by: str) -> DataFrame:
    """Compute ``daily_deliveries`` from rows already deduplicated on the delivery key and ``by``."""
    return distinct_deliveries.groupBy("operator", "day", *by).agg(
        *aliased(deliveries="count(*)")
    )


def explode_views(daily_by_operator: DataFrame) -> DataFrame:
    """Explode rows to every period and to 'both'. Measures must be additive across operators."""
    return explode_operator_and_both(explode_periods(daily_by_operator))


def counts(redeliveries: DataFrame, daily_delivery_counts: DataFrame) -> DataFrame:
    """Count redeliveries and deliveries per operator and period, always including period 'all'.

    ``daily_delivery_counts`` is the output of ``daily_deliveries``, in total or by channel.
    """
    return merge_measures(
        VIEW_KEY,
        explode_periods(distinct_redeliveries(redeliveries)),
        explode_views(daily_delivery_counts.drop("channel")),
        create_key_scaffold(
            redeliveries.sparkSession, operator=OPERATORS, period=[ALL_PERIODS]
        ),
    )


def redelivery_rates(
    redeliveries: DataFrame, daily_delivery_counts: DataFrame
) -> DataFrame:
    """Return ``counts`` with redelivery rates. Daily rows also get their month's count and rate."""
    rates = counts(redeliveries, daily_delivery_counts).withColumn(
        "redelivery_pct", percent("redeliveries", "deliveries", places=2)
    )
    month_window = Window.partitionBy("operator", F.substring("period", 1, 7))

    def get_monthly_value(metric: str) -> Column:
        return F.max(F.when(~is_day(), F.col(metric))).over(month_window)

    return rates.withColumns(
        {
            "month_redeliveries": get_monthly_value("redeliveries"),
            "month_pct": get_monthly_value("redelivery_pct"),
        }
    )


def delivery_counts(
    daily_by_carrier: DataFrame, daily_by_channel: DataFrame
) -> DataFrame:
    """Count deliveries by carrier and by channel. A customer with two carriers counts for each."""
    dimension_counts = {
        "carrier": daily_by_carrier.filter("carrier IS NOT NULL"),
        "channel": daily_by_channel,
    }
    exploded_dfs = (
        explode_views(
            project(df, "operator", "day", "deliveries", dimension=f"'{by}'", name=by)
        )
        for by, df in dimension_counts.items()
    )
    return merge_measures([*VIEW_KEY, "dimension", "name"], *exploded_dfs)


def by_carrier(redeliveries: DataFrame, daily_by_carrier: DataFrame) -> DataFrame:
    """Compute the rate for each carrier with redeliveries. Carriers are matched by exact name."""
    merged = merge_measures(
        [*VIEW_KEY, "carrier"],
        explode_periods(distinct_redeliveries(redeliveries, "carrier")),
        explode_views(daily_by_carrier),
    )
    return merged.filter("redeliveries > 0").withColumn(
        "redelivery_pct", percent("redeliveries", "deliveries", places=2)
    )


def _redeliveries_with_reason(redeliveries: DataFrame, *by: str) -> DataFrame:
    """Count redeliveries with a non-null reason. A redelivery with two reasons counts under each."""
    deduplicated = distinct_redeliveries(redeliveries.filter("reason IS NOT NULL"), *by)
    return sum_by_keys(
        explode_periods(deduplicated), [*VIEW_KEY, *by], ["redeliveries"]
    )


def by_reason(redeliveries: DataFrame) -> DataFrame:
    """Count redeliveries per reason, with each reason's share of the total across reasons."""
    reasons = with_group_aggregate(
        _redeliveries_with_reason(redeliveries, "reason"),
        VIEW_KEY,
        stated="sum(redeliveries)",
    )
    share = percent("redeliveries", "stated", places=2)
    return reasons.withColumn("share_pct", share).drop("stated")


def by_carrier_reason(redeliveries: DataFrame) -> DataFrame:
    """Count redeliveries per carrier and reason."""
    return _redeliveries_with_reason(redeliveries, "carrier", "reason")


def top_reasons(reasons: DataFrame, size: int = TOP_REASONS) -> DataFrame:
    """Return the top ``size`` rows of ``by_reason`` per view. Shares still refer to all reasons."""
    top_rows = top_per_group(
        reasons, VIEW_KEY, [F.desc("redeliveries"), "reason"], size
    )
    return top_rows.select(*VIEW_KEY, "position", "reason", "redeliveries", "share_pct")


def top_carrier_reasons(pairs: DataFrame, size: int = TOP_CARRIER_REASONS) -> DataFrame:
    """Return the top ``size`` rows of ``by_carrier_reason`` per view."""
    top_rows = top_per_group(
        pairs, VIEW_KEY, [F.desc("redeliveries"), "carrier", "reason"], size
    )
    return top_rows.select(*VIEW_KEY, "position", "carrier", "reason", "redeliveries")


def weight_band(upper_bounds: tuple[int, ...]) -> Column:
    """Return a row's weight band label, such as '21 a 50 kg'. Upper bounds are inclusive."""
    band = F.lit(f"+ {upper_bounds[-1] + 1} kg")
    for lower, upper in reversed(list(zip((-1, *upper_bounds), upper_bounds))):
        band = F.when(F.col("weight") <= upper, f"{lower + 1} a {upper} kg").otherwise(
            band
        )
    return band


def by_weight_band(redeliveries: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate daily out-of-hours redeliveries, banded by each customer's total document weight."""
    out_of_hours = redeliveries.filter(F.col("reason") == settings.out_of_hours_reason)
    customer_weights = sum_by_keys(
        explode_operator_and_both(out_of_hours), DELIVERY_KEY, ["weight"]
    )
    banded = customer_weights.withColumn(
        "band", weight_band(settings.weight_band_limits)
    )
    return banded.groupBy("operator", "day", "band").agg(
        *aliased(redeliveries="count(*)", weight="sum(weight)")
    )


def by_channel(
    redeliveries: DataFrame,
    daily_by_channel: DataFrame,
    channels: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Compute count, weight, rate and out-of-hours subtotals for each channel with redeliveries."""
    is_out_of_hours = F.col("reason") == settings.out_of_hours_reason
    customer_weights = (
        explode_operator_and_both(redeliveries)
        .groupBy(*DELIVERY_KEY)
        .agg(
            *aliased(
                weight="sum(weight)",
                late_weight=F.sum(F.when(is_out_of_hours, F.col("weight"))),
            )
        )
    )
    channel_redeliveries = project(
        join_channel_daily(customer_weights, channels),
        "operator",
        "day",
        "channel",
        "weight",
        redeliveries="1L",
        out_of_hours="IF(late_weight IS NULL, 0L, 1L)",
        out_of_hours_weight="late_weight",
    )
    merged = merge_measures(
        [*VIEW_KEY, "channel"],
        explode_periods(channel_redeliveries),
        explode_views(daily_by_channel),
    )
    return merged.filter("redeliveries > 0").select(
        *VIEW_KEY,
        "channel",
        "redeliveries",
        "weight",
        ratio("weight", "redeliveries").alias("mean_weight"),
        "out_of_hours",
        "out_of_hours_weight",
        "deliveries",
        percent("redeliveries", "deliveries").alias("redelivery_pct"),
    )
