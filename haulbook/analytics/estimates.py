"""Approximate aggregations that use mergeable sketches to avoid shuffling the full export."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.functions import cells
from haulbook.functions.periods import month_key
from haulbook.operators.execution import coalesce_for_sketch
from haulbook.operators.rollup import (
    sum_by_keys,
    explode_periods,
    explode_month_and_all,
)
from haulbook.operators.rows import aliased, project
from haulbook.sources.rules import Rules
from haulbook.staging.customers import join_channel_daily
from haulbook.staging.invoices import DELIVERY_KEY
from haulbook.staging.volume import region

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

HEAVY_HITTER_MIN_SHARE = 0.005

# A frequent-items sketch with n counters overcounts by at most 3.5 / n of the rows.
COUNTERS_PER_HEAVY_HITTER = 20


def build_daily_sketches(volume: DataFrame, rules: Rules) -> DataFrame:
    """Build invoice counts and HyperLogLog sketches of customers and deliveries per region and day.

    Values are hashed first because the sketch would otherwise ignore the empty customer key.
    """
    return volume.groupBy(region(rules).alias("region"), "day").agg(
        *aliased(
            invoices="count(*)",
            customers=f"hll_sketch_agg(xxhash64(customer_key), {HLL_LG_CONFIG_K})",
            deliveries=f"hll_sketch_agg(xxhash64(day, customer_key, carrier_key), {HLL_LG_CONFIG_K})",
        )
    )


def estimate_distinct_counts(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct customers and deliveries per region and period."""
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))"
        for name in ("customers", "deliveries")
    }
    grouped = explode_periods(daily_sketches).groupBy("region", "period")
    return grouped.agg(*aliased(invoices="sum(invoices)", **estimates))


def estimate_weight_quantiles(deliveries: DataFrame, channels: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 delivery weights per channel, by month and overall."""
    weights = sum_by_keys(deliveries, DELIVERY_KEY, ["weight"])
    channel_weights = project(
        join_channel_daily(weights, channels),
        "channel",
        month_key=month_key(),
        kg="double(weight)",
    )
    quantiles = F.percentile_approx("kg", list(QUANTILES.values()), QUANTILE_ACCURACY)
    grouped = explode_month_and_all(channel_weights).groupBy("channel", "period")
    return project(
        grouped.agg(*aliased(deliveries="count(*)", quantiles=quantiles)),
        "channel",
        "period",
        "deliveries",
        **{name: f"quantiles[{i}]" for i, name in enumerate(QUANTILES)},
    )


def find_heavy_hitters(
    invoices: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find customers, invoices and plates that account for at least ``min_share`` of all rows.

    A single scan builds one frequent-items sketch per key type without shuffling keys.
    ``row_count`` never undercounts, and overcounts by less than ``min_share / 10`` of all rows.
    """
    keys = project(
        invoices,
        customer=cells.code("cod_cliente").cast("string"),
        invoice=F.concat(cells.company_from_integer("empresa"), F.expr("'/' || nff")),
        plate=F.nullif(cells.plate("placa"), F.lit(cells.NO_PLATE)),
    )
    top_k = math.ceil(2 / min_share)
    sketches = {
        kind: f"approx_top_k({kind}, {top_k}, {top_k * COUNTERS_PER_HEAVY_HITTER})"
        for kind in keys.columns
    }
    candidates = (
        coalesce_for_sketch(keys)
        .agg(*aliased(total_rows="count(*)", **sketches))
        .unpivot("total_rows", keys.columns, "kind", "leaders")
        .selectExpr("kind", "inline(leaders) AS (entry, row_count)", "total_rows")
    )
    return candidates.filter(
        f"entry IS NOT NULL AND row_count >= total_rows * {min_share}BD"
    )
