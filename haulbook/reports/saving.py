"""Cost savings of dedicated vehicles compared with less-than-truckload (LTL) shipping."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulbook.functions.exact import percent
from haulbook.functions.periods import is_all_periods, month_label
from haulbook.operators.execution import materialize
from haulbook.operators.ranking import top_per_group
from haulbook.operators.rollup import (
    sum_by_keys,
    explode_detail_and_total,
    explode_month_and_all,
    with_group_aggregate,
)
from haulbook.operators.rows import aliased, project

WHOLE_PERIOD_LABEL = "Período completo"
TOTAL_LABEL = "TT"
TOP_CITIES = 12

_SUM_COLUMNS = (
    "manifests",
    "invoices",
    "vehicles",
    "weight",
    "dedicated_cost",
    "ltl_cost",
    "saving",
)


def detail(manifests: DataFrame) -> DataFrame:
    """Format manifest lines with integer counts, weights rounded to grams and amounts to cents."""
    return manifests.selectExpr(
        "day",
        "month_key",
        "date_format(day, 'dd/MM/yyyy') AS day_text",
        "manifest",
        "vehicle",
        "city",
        "CAST(invoices AS BIGINT) AS invoices",
        "CAST(vehicles AS BIGINT) AS vehicles",
        "round(weight, 3) AS weight",
        *(
            f"round({name}, 2) AS {name}"
            for name in ("goods_value", "dedicated_cost", "ltl_cost")
        ),
    )


def monthly(manifests: DataFrame) -> DataFrame:
    """Compute monthly savings from unrounded amounts, plus an 'all' row that sums the months."""
    measures = {
        "manifests": "count(*)",
        "vehicles": "CAST(sum(vehicles) AS BIGINT)",
        "weight": "round(sum(weight), 1)",
        "dedicated_cost": "round(sum(dedicated_cost), 2)",
        "ltl_cost": "round(sum(ltl_cost), 2)",
        "saving": "round(sum(ltl_cost) - sum(dedicated_cost), 2)",
    }
    monthly_totals = manifests.groupBy("month_key").agg(
        *aliased(first_day="min(day)", last_day="max(day)", **measures)
    )
    sum_exprs = {name: f"sum({name})" for name in measures}
    period_totals = (
        explode_month_and_all(monthly_totals)
        .groupBy("period")
        .agg(
            *aliased(first_day="min(first_day)", last_day="max(last_day)", **sum_exprs)
        )
    )
    label = F.when(is_all_periods(), WHOLE_PERIOD_LABEL).otherwise(
        month_label("first_day")
    )
    return period_totals.select(
        "period", label.alias("label"), "first_day", "last_day", *measures
    )


def _monthly_totals(lines: DataFrame, *by: str) -> DataFrame:
    """Sum ``detail`` lines by month and ``by``, then explode each row to its month and 'all'."""
    with_measures = lines.selectExpr(
        "*", "1L AS manifests", "ltl_cost - dedicated_cost AS saving"
    )
    return explode_month_and_all(
        sum_by_keys(with_measures, ["month_key", *by], _SUM_COLUMNS)
    )


def kpis(lines: DataFrame) -> DataFrame:
    """Compute savings per period from ``detail`` lines: total, per kg and as a share of LTL cost."""
    return project(
        sum_by_keys(_monthly_totals(lines), ["period"], _SUM_COLUMNS),
        "*",
        saving_per_kg="IF(saving = 0 OR weight = 0, 0, double(saving) / double(weight))",
        reduction_pct="IF(saving = 0 OR ltl_cost = 0, 0, 100 * double(saving) / double(ltl_cost))",
    )


def by_vehicle(lines: DataFrame) -> DataFrame:
    """Compute the saving or loss per vehicle type and period, with a total row.

    ``relative_pct`` is the chart bar length: the row's absolute saving as a percentage of the
    period's largest, with a minimum of 2.
    """
    exploded = explode_detail_and_total(
        _monthly_totals(lines, "vehicle"), "vehicle", TOTAL_LABEL
    )
    totals = materialize(
        sum_by_keys(exploded, ["period", "is_total", "vehicle"], _SUM_COLUMNS).drop(
            "invoices"
        )
    )
    with_max = with_group_aggregate(
        totals, ["period"], largest="max(IF(is_total, 0, abs(saving)))"
    )
    bar_length = F.greatest(
        percent("abs(saving)", "largest"), F.expr("IF(largest > 0, 2, 0)")
    )
    return with_max.withColumn(
        "relative_pct", F.when(F.expr("NOT is_total"), bar_length)
    ).drop("largest")


def by_city(lines: DataFrame) -> DataFrame:
    """Compute the saving or loss per destination city and period."""
    return sum_by_keys(_monthly_totals(lines, "city"), ["period", "city"], _SUM_COLUMNS)


def top_cities(city_totals: DataFrame, size: int = TOP_CITIES) -> DataFrame:
    """Return the top ``by_city`` rows by saving, each with its percentage of the period maximum."""
    sort_order = [F.desc("saving"), "city"]
    top_rows = top_per_group(
        city_totals.filter("saving > 0"), ["period"], sort_order, size
    )
    return project(
        top_rows.withColumn("best", F.max("saving").over(Window.partitionBy("period"))),
        "period",
        "position",
        "city",
        "saving",
        relative_pct=percent("saving", "best"),
    )


def break_even(lines: DataFrame, step_kg: int) -> DataFrame:
    """Find the load weight per vehicle type below which LTL would have been cheaper overall.

    A load is a manifest's lines for one day, with weight measured per vehicle. Shipping the
    ``lighter_loads`` by LTL would increase savings by ``avoidable_loss``, the maximum over all
    thresholds. Candidate thresholds are multiples of ``step_kg``, with no upper limit.
    """
    with_saving = lines.withColumn("saving", F.expr("ltl_cost - dedicated_cost"))
    loads = sum_by_keys(
        with_saving, ["manifest", "day", "vehicle"], ["weight", "vehicles", "saving"]
    )
    bin_index = f"greatest(weight, 0) DIV (greatest(vehicles, 1) * {step_kg})"
    upper_bound = f"({bin_index} + 1) * {step_kg}"
    binned = project(loads, "vehicle", "saving", limit_kg=upper_bound, loads="1L")
    cumulative_window = Window.partitionBy("vehicle").orderBy("limit_kg")
    running_totals = project(
        sum_by_keys(binned, ["vehicle", "limit_kg"], ["loads", "saving"]),
        "*",
        loads_below=F.sum("loads").over(cumulative_window),
        saving_below=F.sum("saving").over(cumulative_window),
    )
    loss_sort_key = "IF(saving_below < 0, struct(saving_below, limit_kg), NULL)"
    return running_totals.groupBy("vehicle").agg(
        *aliased(
            loads="sum(loads)",
            saving="sum(saving)",
            break_even_kg=f"coalesce(min_by(limit_kg, {loss_sort_key}), 0)",
            lighter_loads=f"coalesce(min_by(loads_below, {loss_sort_key}), 0)",
            avoidable_loss="-least(min(saving_below), 0)",
        )
    )
