"""Carrier redelivery rates, adjusted for customer mix.

For each carrier and customer, redeliveries are modelled as deliveries * customer rate * carrier
factor. Customer rates and carrier factors are fitted with alternating updates.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.functions.exact import ratio
from haulbook.operators.execution import materialize
from haulbook.operators.rollup import merge_measures
from haulbook.operators.rows import aliased, project

NUM_ITERATIONS = 10


def compute_adjusted_rates(
    redeliveries: DataFrame, deliveries: DataFrame, num_iterations: int = NUM_ITERATIONS
) -> DataFrame:
    """Compute each carrier's factor and its redelivery rate under the overall customer mix.

    Only monitored carriers are included, so the rule lists bound the size of the per-customer
    arrays and the factor map. With carrier counts collected into one array per customer, each
    iteration is a single scan that shuffles only per-carrier sums.
    """
    customers = materialize(_aggregate_by_customer(redeliveries, deliveries))
    factors: dict[int, float] = {}
    # Customers with no failures have rate 0 regardless of the factors and only affect the counts.
    customers_with_failures = customers.filter("failures > 0")
    for _ in range(num_iterations - 1):
        factors = dict(
            _update_carrier_factors(customers_with_failures, factors)
            .select("carrier_code", "factor")
            .collect()
        )
    carriers = _update_carrier_factors(customers, factors).agg(
        *aliased(
            carriers="collect_list(struct(*))",
            base_rate="sum(exposure) / sum(deliveries)",
        )
    )
    carrier_rows = carriers.selectExpr("inline(carriers)", "base_rate").drop("exposure")
    return carrier_rows.withColumn(
        "adjusted_pct", F.expr("100 * factor * base_rate")
    ).drop("base_rate")


def _aggregate_by_customer(redeliveries: DataFrame, deliveries: DataFrame) -> DataFrame:
    keys = ["carrier_code", "customer"]
    served = project(
        deliveries.select(*keys, "operator", "day").distinct(), *keys, served="1L"
    )
    failed = project(redeliveries.select(*keys, "day").distinct(), *keys, failed="1L")
    pair_counts = merge_measures(keys, served, failed).filter("served > 0")
    return pair_counts.groupBy("customer").agg(
        *aliased(
            cells="collect_list(struct(carrier_code, served, failed))",
            failures="sum(failed)",
        )
    )


def _update_carrier_factors(
    customers: DataFrame, factors: Mapping[int, float]
) -> DataFrame:
    """Compute customer rates from ``factors`` (default 1), then refit the factors to the rates."""
    factor_map = F.map_from_arrays(
        F.lit(list(factors)).cast("array<bigint>"),
        F.lit(list(factors.values())).cast("array<double>"),
    )
    merge_sql = (
        "total + cell.served * coalesce(try_element_at(factors, cell.carrier_code), 1)"
    )
    customer_rates = (
        customers.withColumn("factors", factor_map)
        .withColumn(
            "adjusted", F.expr(f"aggregate(cells, 0D, (total, cell) -> {merge_sql})")
        )
        .withColumn("rate", ratio("failures", "adjusted"))
    )
    sums = aliased(
        deliveries="sum(served)",
        redeliveries="sum(failed)",
        exposure="sum(served * rate)",
    )
    carriers = (
        customer_rates.selectExpr("rate", "inline(cells)")
        .groupBy("carrier_code")
        .agg(*sums)
    )
    return carriers.withColumn("factor", ratio("redeliveries", "exposure"))
