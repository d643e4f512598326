"""Reconcile stored report tables against their sources and each other."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.functions.periods import is_day, is_month, month_key, period_day
from haulbook.jobs import distribution, volume
from haulbook.jobs.runlog import read_completed_tables, logged_run
from haulbook.operators.execution import materialize, new_scratch_path, run_concurrently
from haulbook.operators.rollup import BOTH, sum_by_keys, merge_measures
from haulbook.operators.rows import project
from haulbook.reports import redeliveries, trips
from haulbook.settings import DEFAULTS, Settings
from haulbook.staging.inputs import Inputs
from haulbook.staging.invoices import DELIVERY_KEY

CHECKED_REPORTS = (
    "redelivery_by_reason",
    "redelivery_weight_band",
    "redelivery_rate",
    "trip_grains",
)


def report_reconciliation(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare stored report totals with their expected values by month.

    ``output`` is a folder that both the distribution and volume jobs have written to. If omitted,
    the tables to check are built first. Every difference should be 0, except for 'vehicle_rows',
    where it equals the number of trips without a vehicle type.
    """
    inputs = Inputs(spark, folder, settings)
    output = output or _build_tables(inputs)
    tables = read_completed_tables(spark, output, distribution.JOB, CHECKED_REPORTS)
    tables |= read_completed_tables(spark, output, volume.JOB, ["volume_encoded"])
    day_lookup = volume.read_dimensions(spark, output).codes("day", "day_code")
    check_dfs = (
        df.withColumn("check_name", F.lit(name))
        for name, pair in _build_checks(inputs, tables, day_lookup).items()
        for df in pair
    )
    monthly_totals = merge_measures(["check_name", "month_key"], *check_dfs)
    return monthly_totals.withColumn("difference", F.expr("expected - actual"))


def _build_checks(
    inputs: Inputs, tables: Mapping[str, DataFrame], day_lookup: DataFrame
) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Map each check name to the two DataFrames to sum for ``expected`` and ``actual``."""
    is_both_operators = F.col("operator") == BOTH
    is_out_of_hours = F.col("reason") == inputs.settings.out_of_hours_reason
    encoded_daily_volume = sum_by_keys(
        tables["volume_encoded"], ["day_code"], ["invoices"]
    )
    daily_volume = encoded_daily_volume.join(day_lookup, "day_code")
    reasons = tables["redelivery_by_reason"].filter(
        is_both_operators & is_month() & is_out_of_hours
    )
    weight_bands = tables["redelivery_weight_band"].filter(is_both_operators)
    distinct_deliveries = inputs.deliveries.select(*DELIVERY_KEY).distinct()
    daily_rates = tables["redelivery_rate"].filter(is_both_operators & is_day())
    trips_with_id = inputs.trips.filter("trip_id IS NOT NULL")
    vehicle_rows = tables["trip_grains"].filter(
        is_both_operators & is_month() & ~F.col("is_total")
    )
    return {
        "volume_rows": (
            project(inputs.volume, month_key=month_key(), expected="1L"),
            project(daily_volume, month_key=month_key(), actual="invoices"),
        ),
        "weight_bands": (
            project(reasons, month_key="period", expected="redeliveries"),
            project(weight_bands, month_key=month_key(), actual="redeliveries"),
        ),
        "delivery_days": (
            project(distinct_deliveries, month_key=month_key(), expected="1L"),
            project(
                daily_rates, month_key=month_key(period_day()), actual="deliveries"
            ),
        ),
        "vehicle_rows": (
            project(trips_with_id, month_key=month_key(), expected="1L"),
            project(vehicle_rows, month_key="period", actual="vehicles"),
        ),
    }


def _build_tables(inputs: Inputs) -> str:
    """Write only the cube and the ``CHECKED_REPORTS`` to a scratch folder and return its path."""
    inputs.require("trips", "trips_b", "occurrences", "invoices", "rule_lists")
    output = new_scratch_path(inputs.spark, "reconciliation")
    run_concurrently(
        inputs.spark,
        {
            "cube": lambda: volume.volume_encoded(inputs.spark, inputs.folder, output),
            "reports": lambda: _build_reports(inputs, output),
        },
    )
    return output


def _build_reports(inputs: Inputs, output: str) -> None:
    with logged_run(inputs.spark, distribution.JOB, output) as run:
        run.begin()
        redeliveries_df = materialize(
            inputs.redeliveries.select(*DELIVERY_KEY, "reason", "weight")
        )
        daily_deliveries = redeliveries.daily_deliveries(inputs.deliveries)
        builders = {
            "redelivery_by_reason": lambda: redeliveries.by_reason(redeliveries_df),
            "redelivery_weight_band": lambda: redeliveries.by_weight_band(
                redeliveries_df, inputs.settings
            ),
            "redelivery_rate": lambda: redeliveries.redelivery_rates(
                redeliveries_df, daily_deliveries
            ),
            "trip_grains": lambda: trips.summarize_by_operator(inputs.trip_facts),
        }
        run.write_all(builders)
