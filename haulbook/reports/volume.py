"""National volume reports: invoices, deliveries, weight and goods value.

A delivery is a distinct combination of day, customer and carrier code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.functions.exact import percent
from haulbook.functions.periods import ALL_PERIODS, month_key
from haulbook.operators.execution import materialize
from haulbook.operators.rollup import (
    TOTAL,
    sum_by_keys,
    first_seen_depth,
    explode_periods,
    explode_detail_and_total,
    explode_month_and_all,
    merge_measures,
    with_group_aggregate,
)
from haulbook.operators.rows import project
from haulbook.sources.rules import Rules
from haulbook.staging.volume import region

DELIVERY_KEY = ("customer_key", "day", "carrier_key")
VOLUME_SUM_COLUMNS = ("invoices", "weight", "goods_value")
VOLUME_METRICS = ("invoices", "deliveries", "weight", "goods_value")
LEVELS = ("country", "region", "state", "town")
GEO_COLUMNS = ("region", "uf", "city")


def by_company(volume: DataFrame) -> DataFrame:
    """Aggregate volume by period and company. Shared deliveries count once in the total."""
    company_deliveries = sum_by_keys(
        volume, [*DELIVERY_KEY, "company"], VOLUME_SUM_COLUMNS
    ).withColumns(
        {"deliveries": F.lit(1), "depth": first_seen_depth(DELIVERY_KEY, ["company"])}
    )
    daily = sum_by_keys(company_deliveries, ["day", "company", "depth"], VOLUME_METRICS)
    exploded = explode_detail_and_total(explode_periods(daily), "company").withColumn(
        "deliveries", F.expr("IF(is_total AND depth > 0, 0, deliveries)")
    )
    return sum_by_keys(exploded, ["period", "is_total", "company"], VOLUME_METRICS)


def by_carrier(volume: DataFrame) -> DataFrame:
    """Return monthly and overall volume per carrier code, with its share of national weight."""
    return _national_shares(volume, "carrier_key")


def by_customer(volume: DataFrame) -> DataFrame:
    """Return the ``by_carrier`` metrics per customer code, across all its names and addresses."""
    return _national_shares(volume, "customer_key")


def _national_shares(volume: DataFrame, key: str) -> DataFrame:
    deliveries = sum_by_keys(volume, DELIVERY_KEY, VOLUME_SUM_COLUMNS).withColumns(
        {"month_key": month_key(), "deliveries": F.lit(1)}
    )
    exploded = explode_month_and_all(
        sum_by_keys(deliveries, ["month_key", key], VOLUME_METRICS)
    )
    aggregated = materialize(sum_by_keys(exploded, ["period", key], VOLUME_METRICS))
    with_national = with_group_aggregate(aggregated, ["period"], national="sum(weight)")
    return with_national.withColumn("weight_pct", percent("weight", "national")).drop(
        "national"
    )


def _monthly_town_totals(volume: DataFrame, rules: Rules) -> DataFrame:
    """Sum volume by month, town and the first-seen depths of deliveries and customers."""
    stops = (
        sum_by_keys(volume, [*DELIVERY_KEY, "uf", "city"], VOLUME_SUM_COLUMNS)
        .withColumns(
            {"region": region(rules), "month_key": month_key(), "deliveries": F.lit(1)}
        )
        .withColumn("delivery_depth", first_seen_depth(DELIVERY_KEY, GEO_COLUMNS))
    )
    extra_keys = ["month_key", "delivery_depth"]
    customers = (
        sum_by_keys(stops, ["customer_key", *GEO_COLUMNS, *extra_keys], VOLUME_METRICS)
        .withColumn(
            "overall_depth", first_seen_depth(["customer_key"], GEO_COLUMNS, extra_keys)
        )
        .withColumn(
            "month_depth",
            first_seen_depth(["customer_key", "month_key"], GEO_COLUMNS, extra_keys),
        )
        .withColumn("customers", F.lit(1))
    )
    keys = [*GEO_COLUMNS, *extra_keys, "overall_depth", "month_depth"]
    return sum_by_keys(customers, keys, (*VOLUME_METRICS, "customers"))


def by_region(volume: DataFrame, rules: Rules) -> DataFrame:
    """Return monthly and overall volume at country, region, state and town level.

    Deliveries and customers are distinct counts at every level. Tagging each with its first-seen
    depth makes the counts additive, which avoids shuffling the large tables again for each level.
    """
    level_columns = F.posexplode(F.lit(list(LEVELS))).alias("depth", "level")
    exploded = project(
        explode_month_and_all(_monthly_town_totals(volume, rules)).select(
            "*", level_columns
        ),
        "period",
        "level",
        *VOLUME_SUM_COLUMNS,
        **{
            name: f"IF(depth > {n}, {name}, '{TOTAL}')"
            for n, name in enumerate(GEO_COLUMNS)
        },
        deliveries="IF(delivery_depth <= depth, deliveries, 0)",
        customers=f"IF(IF(period = '{ALL_PERIODS}', overall_depth, month_depth) <= depth, customers, 0)",
    )
    metrics = ("invoices", "deliveries", "customers", "weight", "goods_value")
    aggregated = materialize(
        sum_by_keys(exploded, ["period", "level", *GEO_COLUMNS], metrics)
    )
    with_national = with_group_aggregate(
        aggregated, ["period"], national="sum(IF(level = 'country', weight, 0))"
    )
    return with_national.withColumn("weight_pct", percent("weight", "national")).drop(
        "national"
    )


def drill_down(
    volume: DataFrame, by: Sequence[str], customer_col: str = "customer_key"
) -> DataFrame:
    """Roll up volume and customer counts over each prefix of ``by``, including the grand total.

    ``depth`` is the number of columns a row is grouped by; the rest are set to 'TOTAL'. Deliveries
    and customers are distinct counts in every row, with ``customer_col`` identifying the customer.
    Empty input returns no rows. Only the finest-grained aggregates are exploded for each depth.
    """
    labels = [f"label_{n}" for n in range(len(by))]
    labeled = project(
        volume, "*", **{label: f"string({name})" for label, name in zip(labels, by)}
    )

    def mark_first_seen(metric: str, *entity_keys: str) -> DataFrame:
        distinct_rows = labeled.select(*entity_keys, *labels).distinct()
        depth = first_seen_depth(entity_keys, labels) if labels else "0"
        return project(distinct_rows, *labels, counts_from=depth, **{metric: "1L"})

    base_aggregates = merge_measures(
        [*labels, "counts_from"],
        project(labeled, *labels, *VOLUME_SUM_COLUMNS, counts_from="0"),
        mark_first_seen("deliveries", customer_col, "day", "carrier_key"),
        mark_first_seen("customers", customer_col),
    )
    depths = F.explode(F.lit(list(range(len(by) + 1))))
    rollup_labels = {
        name: F.expr(f"IF(depth > {n}, {name}, '{TOTAL}')")
        for n, name in enumerate(labels)
    }
    exploded = (
        base_aggregates.withColumn("depth", depths)
        .filter("depth >= counts_from")
        .withColumns(rollup_labels)
    )
    metrics = ("invoices", "deliveries", "customers", "weight", "goods_value")
    return sum_by_keys(exploded, ["depth", *labels], metrics).toDF(
        "depth", *by, *metrics
    )


def totals(volume: DataFrame) -> DataFrame:
    """Return one row of control totals that must reconcile with the source."""
    deliveries = sum_by_keys(volume, DELIVERY_KEY, VOLUME_SUM_COLUMNS).withColumn(
        "deliveries", F.lit(1)
    )
    return sum_by_keys(deliveries, [], VOLUME_METRICS)
