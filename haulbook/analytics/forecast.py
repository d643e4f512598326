"""Four-week forecast of daily deliveries per region, backtested on the latest four weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulbook.operators.execution import materialize_with_metrics
from haulbook.operators.rollup import merge_measures
from haulbook.operators.rows import aliased, project
from haulbook.reports.volume import DELIVERY_KEY
from haulbook.sources.rules import Rules
from haulbook.staging.volume import region

HORIZON_DAYS = 28
LEVEL_WINDOW_DAYS = 56
MONTH_END_START_DAY = 25


def build_daily_delivery_series(volume: DataFrame, rules: Rules) -> DataFrame:
    """Build gap-filled daily delivery counts per region; ``age`` is days before the latest date."""
    deliveries = project(volume, *DELIVERY_KEY, region=region(rules)).distinct()
    aggregated = deliveries.groupBy("region", "day").agg(
        *aliased(deliveries="count(*)")
    )
    counts, date_range = materialize_with_metrics(
        aggregated, first="min(day)", last="max(day)"
    )
    first_day, last_day = (
        F.lit(date_range[bound]).cast("date") for bound in ("first", "last")
    )
    regions = counts.select("region").distinct()
    calendar = regions.withColumn("day", F.explode(F.sequence(first_day, last_day)))
    daily_series = merge_measures(["region", "day"], counts, calendar)
    return daily_series.withColumn("age", F.datediff(last_day, "day"))


def backtest(daily_series: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forecast the latest ``horizon`` days from earlier data, with ``average`` as a baseline.

    The forecast is the weekday mean multiplied by a month-end seasonality factor and a level
    adjustment from the last eight weeks of training data. Each region has one row per day, so
    window partition size is bounded by the date range.
    """

    def over_region(aggregate: str, *partition_cols: str | Column) -> Column:
        return F.expr(aggregate).over(Window.partitionBy("region", *partition_cols))

    def correction_factor(
        fitted_col: str, condition: str, *partition_cols: Column
    ) -> Column:
        actual, expected = (
            over_region(f"sum(IF({condition}, {column}, 0))", *partition_cols)
            for column in ("known", fitted_col)
        )
        return F.coalesce(F.try_divide(actual, expected), F.lit(1.0))

    is_training = f"age >= {horizon}"
    is_recent = f"{is_training} AND age < {horizon + LEVEL_WINDOW_DAYS}"
    is_month_end = F.dayofmonth("day") >= MONTH_END_START_DAY
    return (
        daily_series.withColumn("known", F.expr(f"IF({is_training}, deliveries, NULL)"))
        .withColumn("average", over_region("avg(known)"))
        .withColumn(
            "usual",
            F.coalesce(over_region("avg(known)", F.dayofweek("day")), "average"),
        )
        .withColumn(
            "pattern",
            F.col("usual") * correction_factor("usual", is_training, is_month_end),
        )
        .withColumn(
            "forecast", F.col("pattern") * correction_factor("pattern", is_recent)
        )
        .filter(f"NOT {is_training} AND average > 0")
        .select("region", "day", "deliveries", "forecast", "average")
    )


def compute_forecast_errors(backtest_results: DataFrame) -> DataFrame:
    """Compute the total absolute error of the forecast and the mean baseline per region."""
    return backtest_results.groupBy("region").agg(
        *aliased(
            deliveries="sum(deliveries)",
            forecast_error="sum(abs(forecast - deliveries))",
            average_error="sum(abs(average - deliveries))",
        )
    )
