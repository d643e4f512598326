"""Export daily metrics partitioned by month, so a page loads only the month it shows."""

from __future__ import annotations

from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.functions.exact import published
from haulbook.functions.periods import is_day, month_key, period_day
from haulbook.operators.execution import materialize, new_scratch_path, run_concurrently
from haulbook.operators.rollup import union_by_name
from haulbook.operators.rows import aliased, project
from haulbook.reports import fleet, geography, periods, redeliveries, trips
from haulbook.settings import DEFAULTS, Settings
from haulbook.sources import files
from haulbook.sources.store import (
    rebalance_for_write,
    distribute_small_partitions,
    read_stored,
    write_table,
)
from haulbook.staging.inputs import Inputs

# The output schema of each record set. Readers declare this schema instead of inferring one.
RECORD_SCHEMAS = {
    "trip_grains": (
        "operator string, period string, is_total boolean, vehicle string, vehicles bigint, "
        "weight double, capacity double, freight double, stops double, cost_per_kg double, "
        "occupancy_pct double, mean_stops double, mean_weight double"
    ),
    "redelivery_by_carrier": (
        "operator string, period string, carrier string, redeliveries bigint, deliveries bigint, "
        "redelivery_pct double"
    ),
    "fleet_grains": (
        "dimension string, period string, name string, offered bigint, used bigint, used_pct double"
    ),
    "redelivery_weight_band": (
        "operator string, day date, band string, redeliveries bigint, weight double"
    ),
    "geo_daily": (
        "operator string, day date, block string, area string, deliveries bigint, "
        "invoices bigint, weight double"
    ),
}

# The column summed as a control total, so consumers can verify that a month is complete.
CONTROL_COLUMNS = {
    "trip_grains": "vehicles",
    "redelivery_by_carrier": "redeliveries",
    "fleet_grains": "offered",
    "redelivery_weight_band": "redeliveries",
    "geo_daily": "deliveries",
}

SERIES_SCHEMA = "series string, day date, month_key string, figure double"
SERIES_PARTITION_COLUMNS = ("series", "month_key")


def record_set_export(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the daily reports as JSON record sets, each partitioned by month.

    Returns monthly record counts, date ranges and control totals, read back from the output
    files. A rerun overwrites the files.
    """
    output = output or new_scratch_path(spark, "record_sets")
    inputs = Inputs(spark, folder, settings).require(
        "trips",
        "trips_b",
        "occurrences",
        "invoices",
        "fleet_offered",
        "fleet_used",
        "rule_lists",
    )
    redelivery_df = materialize(inputs.redeliveries.drop("invoice_no", "plate"))
    carrier_daily = redeliveries.daily_deliveries(inputs.deliveries, "carrier")
    builders = {
        "geo_daily": lambda: geography.daily_area_metrics(
            inputs.source("invoices"), inputs.rules, settings
        ),
        "redelivery_by_carrier": lambda: redeliveries.by_carrier(
            redelivery_df, carrier_daily
        ),
        "redelivery_weight_band": lambda: redeliveries.by_weight_band(
            redelivery_df, settings
        ),
        "trip_grains": lambda: trips.summarize_by_operator(inputs.trip_facts),
        "fleet_grains": lambda: fleet.summarize_by_grain(inputs.fleet),
    }

    def export(name: str) -> DataFrame:
        write_record_set(builders[name](), output, name)
        return _select_control_values(name, read_record_set(spark, output, name))

    control_dfs = run_concurrently(
        spark, {name: partial(export, name) for name in builders}
    )
    by_month = union_by_name(control_dfs.values()).groupBy("record_set", "month_key")
    return by_month.agg(
        *aliased(
            records="count(*)",
            first_day="min(day)",
            last_day="max(day)",
            control_total="sum(control)",
        )
    )


def write_record_set(report: DataFrame, output: str, name: str) -> None:
    """Overwrite a record set with the daily rows of its report."""
    if "period" in report.columns:
        records = report.filter(is_day()).withColumn(
            "month_key", month_key(period_day())
        )
    else:
        records = report.withColumn("month_key", month_key())
    by_month = rebalance_for_write(published(records), "month_key")
    write_table(by_month, f"{output}/{name}", ["month_key"], "json")


def read_record_set(
    spark: SparkSession, output: str, name: str, month: str | None = None
) -> DataFrame:
    """Read an exported record set, pruning to the ``month`` partition if given."""
    schema = f"{RECORD_SCHEMAS[name]}, month_key string"
    records = read_stored(spark, f"{output}/{name}", schema, "json")
    return records if month is None else records.filter(F.col("month_key") == month)


def _select_control_values(name: str, records: DataFrame) -> DataFrame:
    day = period_day() if "period" in records.columns else "day"
    control_col = CONTROL_COLUMNS[name]
    return project(
        records, "month_key", record_set=f"'{name}'", day=day, control=control_col
    )


def latest_month_series(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the daily chart series partitioned by month, and return the latest month of each."""
    path = f"{output or new_scratch_path(spark, 'charts')}/day_series"
    inputs = Inputs(spark, folder, settings)
    utilisation = fleet.utilisation(inputs.fleet, settings)
    series_df = periods.day_series(inputs.trip_facts, inputs.redeliveries, utilisation)
    write_table(
        distribute_small_partitions(series_df, *SERIES_PARTITION_COLUMNS),
        path,
        SERIES_PARTITION_COLUMNS,
    )
    return read_month_series(spark, path)


def read_month_series(
    spark: SparkSession, path: str, month: str | None = None
) -> DataFrame:
    """Read one month of each series, by default its latest, found by listing partition folders."""
    series_df = read_stored(spark, path, SERIES_SCHEMA)
    if month is not None:
        return series_df.filter(F.col("month_key") == month)
    latest_month_filters = (
        (F.col("series") == series)
        & (
            F.col("month_key")
            == max(files.list_partition_values(spark, f"{path}/series={series}"))
        )
        for series in files.list_partition_values(spark, path)
    )
    return series_df.filter(reduce(or_, latest_month_filters, F.lit(False)))
