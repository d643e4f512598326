"""Event sequence analysis per invoice and per customer.

Windows run over data already reduced to one row per key and day, so the date range bounds the
partition size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulbook.operators.execution import materialize
from haulbook.operators.joins import join_lookups
from haulbook.operators.rollup import sum_by_keys
from haulbook.operators.rows import aliased
from haulbook.staging.invoices import INVOICE_NO_FIRST_KEY, INVOICE_KEY

EPISODE_GAP_DAYS = 7


def invoice_attempts(departures: DataFrame) -> DataFrame:
    """Summarise attempts, gaps and carrier changes for invoices dispatched on multiple days.

    Only retries are aggregated, so single-attempt invoices add no aggregation state.
    """
    invoice_window = Window.partitionBy(*INVOICE_NO_FIRST_KEY).orderBy("day")
    retries = departures.withColumns(
        {
            "day_before": F.lag("day").over(invoice_window),
            "carrier_before": F.lag("carrier_code").over(invoice_window),
        }
    ).filter("day_before IS NOT NULL")
    return retries.groupBy(*INVOICE_KEY).agg(
        *aliased(
            attempts="count(*) + 1",
            first_day="min(day_before)",
            last_day="max(day)",
            first_carrier="min_by(carrier_before, day)",
            last_carrier="max_by(carrier_code, day)",
            carrier_changes="count_if(carrier_code != carrier_before)",
            longest_gap_days="max(datediff(day, day_before))",
        )
    )


def find_redelivery_episodes(
    redeliveries: DataFrame, gap_days: int = EPISODE_GAP_DAYS
) -> DataFrame:
    """Find episodes of two or more redelivery days per customer, with gaps up to ``gap_days``."""
    daily_totals = materialize(
        sum_by_keys(
            redeliveries, ["customer", "day", "carrier_code", "reason"], ["weight"]
        )
    )
    customer_window = Window.partitionBy("customer").orderBy("day")
    is_same_episode = F.datediff("day", F.lag("day").over(customer_window)) <= gap_days
    episodes = (
        daily_totals.select("customer", "day")
        .distinct()
        .withColumn("opening", F.when(is_same_episode, None).otherwise(F.col("day")))
        .withColumn("first_day", F.max("opening").over(customer_window))
    )
    grouped = join_lookups(daily_totals, (episodes, ["customer", "day"])).groupBy(
        "customer", "first_day"
    )
    return grouped.agg(
        *aliased(
            last_day="max(day)",
            redeliveries="count(DISTINCT day)",
            carriers="count(DISTINCT carrier_code)",
            reasons="count(DISTINCT reason)",
            weight="sum(weight)",
        )
    ).filter("redeliveries > 1")
