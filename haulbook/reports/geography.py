"""Home-state deliveries by area: capital zones and metropolitan, coastal and inland towns."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.functions import cells
from haulbook.functions.text import map_values, title_case_town
from haulbook.operators.execution import materialize
from haulbook.operators.rollup import sum_by_keys
from haulbook.operators.rows import aliased, project
from haulbook.settings import Settings
from haulbook.sources.rules import Rules
from haulbook.staging.invoices import matches_company, with_parsed_codes

log = logging.getLogger(__name__)

NO_ZONE = "Sem CEP"
AREA_DAY_KEY = ("operator", "day", "block", "area")


def _filter_home_state(invoices: DataFrame, settings: Settings) -> DataFrame:
    return invoices.filter(F.col("uf") == settings.home_state)


def _with_address(invoices: DataFrame) -> DataFrame:
    return project(
        invoices, "*", city=cells.clean("cidade"), postal=cells.postal_code("cod_cep")
    )


def with_area(addresses: DataFrame, rules: Rules) -> DataFrame:
    """Add ``block`` and ``area``. The area is the postal zone in the capital and the town elsewhere."""
    city = F.col("city")
    in_capital = city.isin(*rules.capital_towns)
    block = (
        F.when(in_capital, "Capital")
        .when(city.isin(*rules.coast_towns), "Litoral")
        .when(city.isin(*rules.metro_towns), "RMSP")
        .otherwise("Interior")
    )
    zone = map_values(F.substring("postal", 1, 2), rules.postal_zones, F.lit(NO_ZONE))
    area = F.when(in_capital, zone).otherwise(
        map_values(city, rules.town_names, title_case_town(city))
    )
    return addresses.withColumns({"block": block, "area": area})


def classify_addresses(
    invoices: DataFrame, rules: Rules, settings: Settings
) -> DataFrame:
    """Assign a block and area to each distinct town and postal code in the home state."""
    addresses = _with_address(_filter_home_state(invoices, settings))
    return with_area(addresses.select("city", "postal").distinct(), rules)


def _operator_rows(invoices: DataFrame, rules: Rules, settings: Settings) -> DataFrame:
    """Tag monitored carriers' dated home-state invoice rows with their operator and area.

    Operator b's trip sheet has no addresses, so all of its carriers' invoices are used as a proxy.
    """
    carrier = F.col("carrier_code")
    dated_invoices = with_parsed_codes(_filter_home_state(invoices, settings)).filter(
        "day IS NOT NULL"
    )
    monitored_invoices = dated_invoices.filter(carrier.isin(rules.monitored_carriers))
    operators = F.array(
        F.when(
            matches_company(settings.company_a) & carrier.isin(*rules.carriers_a), "a"
        ),
        F.when(carrier.isin(*rules.carriers_b), "b"),
    )
    tagged_invoices = monitored_invoices.withColumn(
        "operator", F.explode(operators)
    ).filter("operator IS NOT NULL")
    return project(
        with_area(_with_address(tagged_invoices), rules),
        *AREA_DAY_KEY,
        "nff",
        "customer",
        weight=cells.double_amount("peso_bruto"),
    )


def area_deliveries(invoices: DataFrame, rules: Rules, settings: Settings) -> DataFrame:
    """Compute deliveries and weight as in ``daily_area_metrics``, skipping the expensive invoice count."""
    customer_weights = sum_by_keys(
        _operator_rows(invoices, rules, settings),
        [*AREA_DAY_KEY, "customer"],
        ["weight"],
    )
    return customer_weights.groupBy(*AREA_DAY_KEY).agg(
        *aliased(deliveries="count(customer)", weight="round(sum(weight), 2)")
    )


def aggregate_area_days(
    invoices: DataFrame, rules: Rules, settings: Settings
) -> DataFrame:
    """Count distinct customers and invoice numbers and sum weight per operator, day and area.

    Rows with a null block count a day's distinct customers across all areas. Grouping sets
    deduplicate for all three counts in one pass, with each counted value in the shuffle key to
    distribute the work across the cluster.
    """
    grouping_sets = [
        [*AREA_DAY_KEY, "customer"],
        [*AREA_DAY_KEY, "nff"],
        ["operator", "day", "customer"],
    ]
    deduplicated = (
        _operator_rows(invoices, rules, settings)
        .groupingSets(grouping_sets, *AREA_DAY_KEY, "customer", "nff")
        .agg(*aliased(weight="IF(grouping(nff) = 0, sum(weight), NULL)"))
    )
    return deduplicated.groupBy(*AREA_DAY_KEY).agg(
        *aliased(
            deliveries="count(customer)",
            invoices="count(nff)",
            weight="round(sum(weight), 2)",
        )
    )


def operator_coverage(daily_metrics: DataFrame) -> DataFrame:
    """Count each operator's deliveries and distinct areas from ``aggregate_area_days`` output."""
    return daily_metrics.groupBy("operator").agg(
        *aliased(
            deliveries="sum(IF(block IS NULL, deliveries, 0))",
            areas="count(DISTINCT area)",
        )
    )


def daily_area_metrics(
    invoices: DataFrame, rules: Rules, settings: Settings
) -> DataFrame:
    """Return the area-level rows of ``aggregate_area_days`` and log ``operator_coverage``."""
    daily_metrics = materialize(aggregate_area_days(invoices, rules, settings))
    for operator, delivery_count, area_count in sorted(
        operator_coverage(daily_metrics).collect()
    ):
        log.info(
            "geography of operator %s: %d deliveries in %d areas",
            operator,
            delivery_count,
            area_count,
        )
    return daily_metrics.filter("block IS NOT NULL")
