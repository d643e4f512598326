"""Build reports for selected periods using only the distribution job's stored tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulbook.functions.periods import ALL_PERIODS
from haulbook.jobs.distribution import JOB, distribution_report_job
from haulbook.jobs.runlog import MONTH, read_completed_tables
from haulbook.operators.execution import new_scratch_path
from haulbook.operators.rollup import union_by_name
from haulbook.operators.rows import project
from haulbook.reports import redeliveries
from haulbook.settings import DEFAULTS, Settings

# The KPI cards and tables that a report page shows for a period.
PAGE_TABLES = (
    "period_kpis",
    "kpi_shared_dedicated",
    "vehicle_table_with_total",
    "redelivery_rate",
    "redelivery_by_carrier",
    "top_reasons",
    "top_carrier_reasons",
    "redelivery_by_plate",
    "fleet_table_with_total",
)
LINE_SCHEMA = (
    "period string, scope string, is_total boolean, item string, plate string, reason string, "
    "position bigint, vehicles bigint, mean_stops double, mean_weight double, "
    "occupancy_pct double, cost_per_kg double, is_fallback boolean, total_vehicles bigint, "
    "total_deliveries double, total_weight double, redeliveries bigint, deliveries bigint, "
    "redelivery_pct double, share_pct double, offered bigint, used bigint, used_pct double, "
    "badge string"
)

# Top-N reports are computed on demand from these stored tables.
_TOP_N_REPORTS = {
    "top_reasons": ("redelivery_by_reason", redeliveries.top_reasons),
    "top_carrier_reasons": (
        "redelivery_by_carrier_reason",
        redeliveries.top_carrier_reasons,
    ),
}
_COLUMN_ALIASES = {
    "scope": ("operator", "dimension"),
    "item": ("vehicle", "carrier", "name"),
}
_COLUMN_DEFAULTS = {"is_total": "false", "item": "''", "plate": "''", "reason": "''"}


def stored_period_report(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the distribution job, then report on all time and each page's latest day and month."""
    output = output or new_scratch_path(spark, JOB)
    distribution_report_job(spark, folder, output, settings)
    (available,) = read_completed_tables(
        spark, output, JOB, ["available_periods"]
    ).values()
    latest = available.filter("is_latest").collect()
    periods = {
        ALL_PERIODS,
        *(str(row.day) for row in latest),
        *(row.month_key for row in latest),
    }
    return build_period_report(spark, output, *sorted(periods))


def read_period_tables(
    spark: SparkSession, output: str, *periods: str
) -> dict[str, DataFrame]:
    """Read the ``PAGE_TABLES`` for the given days, months or 'all', pruning other month partitions.

    Raises ``SourceError`` unless the distribution job's latest run in ``output`` succeeded.
    """
    for period in periods:
        if not re.fullmatch(rf"{ALL_PERIODS}|\d{{4}}(-\d\d){{1,2}}", period):
            raise ValueError(
                f"{period!r} is not a day (2026-03-14), a month (2026-03) or 'all'"
            )
    specs = {
        name: _TOP_N_REPORTS.get(name, (name, lambda df: df)) for name in PAGE_TABLES
    }
    month_filter = F.col(MONTH).isin(sorted({period[:7] for period in periods}))
    tables = read_completed_tables(
        spark, output, JOB, [source for source, _ in specs.values()], month_filter
    )
    period_filter = F.col("period").isin(*periods)
    return {
        name: transform(tables[source].filter(period_filter))
        for name, (source, transform) in specs.items()
    }


def build_period_report(spark: SparkSession, output: str, *periods: str) -> DataFrame:
    """Union the results of ``read_period_tables``, with each row's source table in ``report``."""
    schema = StructType.fromDDL(LINE_SCHEMA)

    def conform_to_schema(name: str, df: DataFrame) -> DataFrame:
        def resolve_column(column: str) -> str:
            matches = (
                alias
                for alias in (column, *_COLUMN_ALIASES.get(column, ()))
                if alias in source_columns
            )
            return next(matches, _COLUMN_DEFAULTS.get(column, "NULL"))

        source_columns = df.columns
        casts = {
            c.name: f"CAST({resolve_column(c.name)} AS {c.dataType.simpleString()})"
            for c in schema
        }
        return project(df, report=f"'{name}'", **casts)

    return union_by_name(
        conform_to_schema(*item)
        for item in read_period_tables(spark, output, *periods).items()
    )
