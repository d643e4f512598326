"""The main job, which builds all report tables and the summary KPIs from the raw sheets."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from haulbook.functions.periods import is_all_periods
from haulbook.jobs.runlog import JobRun, logged_run
from haulbook.operators.execution import materialize_all, run_concurrently
from haulbook.operators.rollup import BOTH, OPERATORS, explode_options, merge_measures
from haulbook.operators.rows import project
from haulbook.reports import (
    fleet,
    geography,
    orders,
    periods,
    plates,
    quality,
    redeliveries,
    trips,
)
from haulbook.settings import DEFAULTS, Settings
from haulbook.staging import occurrences
from haulbook.staging.inputs import Inputs
from haulbook.staging.invoices import DELIVERY_KEY

log = logging.getLogger(__name__)

JOB = "distribution_report"
SOURCES = (
    "trips",
    "trips_b",
    "invoices",
    "occurrences",
    "customer_registry",
    "fleet_offered",
    "fleet_used",
    "orders_dedicated",
    "orders_planned",
    "orders_pending",
    "rule_lists",
)


def distribution_report_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write all distribution reports under ``output`` and return one summary row per operator.

    Nothing is written if a required input or column is missing. Missing order sheets are treated
    as empty. Dated tables are partitioned by month, and a rerun overwrites every table.
    """
    with logged_run(spark, JOB, output) as run:
        inputs = Inputs(spark, folder, settings).require(*SOURCES)
        run.begin()
        results = run_concurrently(
            spark,
            {
                "invoices": lambda: _prepare_delivery_reports(inputs),
                "sheets": lambda: _write_sheet_reports(run, inputs),
            },
        )
        (redelivery_df, channel_daily, builders), (trip_df, fleet_df, tables) = (
            results.values()
        )
        builders["period_kpis"] = lambda: periods.kpis(
            trip_df,
            redeliveries.counts(redelivery_df, channel_daily),
            fleet.utilisation(fleet_df, settings),
        )
        builders["available_periods"] = lambda: periods.available_days(
            trip_df, redelivery_df, fleet_df
        )
        tables |= run.write_all(builders, by_month=True)
        _warn_unattributed_redeliveries(tables["dq_redelivery"])
        return build_operator_summary(tables)


def _write_sheet_reports(
    run: JobRun, inputs: Inputs
) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    """Write the reports that do not depend on invoices.

    Returns the pre-aggregated trips, the pre-aggregated fleet data and the written tables.
    """
    settings = inputs.settings
    trip_df, fleet_df = materialize_all(
        trips.condensed(inputs.trip_facts), fleet.pre_aggregate(inputs.fleet)
    )
    builders = {
        "vehicle_table_with_total": lambda: trips.vehicle_table(trip_df, settings),
        "trip_kpis": lambda: trips.kpis(trip_df, settings),
        "trip_grains": lambda: trips.summarize_by_operator(trip_df),
        "km_band_grains": lambda: trips.summarize_by_distance_band(trip_df),
        "segment_grains": lambda: trips.segment_grains(trip_df),
        "fleet_utilisation": lambda: fleet.utilisation(fleet_df, settings),
        "fleet_grains": lambda: fleet.summarize_by_grain(fleet_df),
        "fleet_table_with_total": lambda: fleet.table_with_total(fleet_df, settings),
        "dedicated_loads": lambda: orders.dedicated_loads(inputs.dedicated_orders),
        "kpi_shared_dedicated": lambda: orders.shared_and_dedicated(
            trip_df, orders.dedicated_loads(inputs.dedicated_orders)
        ),
        "planned_deliveries": lambda: orders.planned_deliveries(inputs.planned_orders),
        "pending_deliveries": lambda: inputs.pending_deliveries,
    }
    tables = run.write_all(builders, by_month=True)
    trips.warn_without_fresh_trips(
        inputs.trips_of_a, settings, f"{run.output}/routes_found"
    )
    return trip_df, fleet_df, tables


def _prepare_delivery_reports(
    inputs: Inputs,
) -> tuple[DataFrame, DataFrame, dict[str, Callable[[], DataFrame]]]:
    """Return redeliveries, daily deliveries by channel and invoice report builders (slowest first).

    The invoice export is read once. Intermediate results shared by several reports are
    materialized once, at the coarsest grain that all of those reports can use.
    """
    rules, settings = inputs.rules, inputs.settings
    inputs.parse_once()
    incidents, deliveries, carrier_names, channels = materialize_all(
        inputs.charged_incidents,
        inputs.deliveries.select(*DELIVERY_KEY, *plates.VEHICLE_KEY).distinct(),
        inputs.carrier_names,
        inputs.channels,
    )
    lazy_redeliveries = occurrences.redeliveries(incidents, carrier_names, rules)
    redelivery_df, carrier_daily, channel_daily, plate_daily = materialize_all(
        lazy_redeliveries,
        redeliveries.daily_deliveries(deliveries, "carrier"),
        redeliveries.daily_channel_deliveries(deliveries, channels),
        plates.plate_deliveries(
            lazy_redeliveries,
            redeliveries.count_by_day(deliveries, *plates.VEHICLE_KEY),
        ),
    )
    builders = {
        "redelivery_by_plate": lambda: plates.by_plate(redelivery_df, plate_daily),
        "geo_daily": lambda: geography.daily_area_metrics(
            inputs.source("invoices"), rules, settings
        ),
        "redelivery_by_channel": lambda: redeliveries.by_channel(
            redelivery_df, channel_daily, channels, settings
        ),
        "delivery_counts": lambda: redeliveries.delivery_counts(
            carrier_daily, channel_daily
        ),
        "redelivery_rate": lambda: redeliveries.redelivery_rates(
            redelivery_df, channel_daily
        ),
        "redelivery_by_carrier": lambda: redeliveries.by_carrier(
            redelivery_df, carrier_daily
        ),
        "redelivery_by_reason": lambda: redeliveries.by_reason(redelivery_df),
        "redelivery_by_carrier_reason": lambda: redeliveries.by_carrier_reason(
            redelivery_df
        ),
        "redelivery_weight_band": lambda: redeliveries.by_weight_band(
            redelivery_df, settings
        ),
        "plate_deliveries": lambda: plate_daily,
        "dq_redelivery": lambda: quality.attribution_funnel(
            incidents, carrier_names, rules
        ),
    }
    return redelivery_df, channel_daily, builders


def _warn_unattributed_redeliveries(funnel: DataFrame) -> None:
    for row in sorted(funnel.collect()):
        if row.no_departure or row.unknown_carrier:
            log.warning(
                "operator %s: of %d redelivery occurrences, %d match no departure (%d of them have "
                "no carrier at all) and %d have a carrier that is on no invoice",
                row.operator,
                row.selected,
                row.no_departure,
                row.no_carrier,
                row.unknown_carrier,
            )


def build_operator_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return overall KPIs per operator. Route segments and dedicated loads belong to operator a."""
    kpis = tables["trip_kpis"]
    trip_metrics = project(
        kpis, "trips", "weight", "occupancy_pct", "cost_per_kg", operator="scope"
    )
    segments = project(
        kpis,
        evening_trips="IF(scope = 'evening', trips, 0)",
        fresh_trips="IF(scope = 'fresh', trips, 0)",
    )
    rates = tables["redelivery_rate"].filter(is_all_periods())
    loads = project(
        tables["dedicated_loads"].filter(is_all_periods()), dedicated_weight="weight"
    )
    utilisation = (
        tables["fleet_utilisation"].filter(is_all_periods()).select("used_pct")
    )
    backlog = project(
        orders.backlog_totals(
            tables["planned_deliveries"], tables["pending_deliveries"]
        ),
        **{
            status: f"IF(status = '{status}', deliveries, 0)"
            for status in ("planned", "pending")
        },
    )
    return merge_measures(
        ["operator"],
        trip_metrics.filter(trip_metrics["operator"].isin(*OPERATORS)),
        rates.select("operator", "redeliveries", "deliveries", "redelivery_pct"),
        *(explode_options(df, "operator", ("a", BOTH)) for df in (segments, loads)),
        *(explode_options(df, "operator", OPERATORS) for df in (utilisation, backlog)),
    )
