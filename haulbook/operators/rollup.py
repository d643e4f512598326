"""Rollups of daily aggregates to months, operators and totals.

Reports first aggregate their source by day, then explode the result to every period and total.
Unlike grouping sets on the source rows, this fan-out does not grow with the source row count.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulbook.functions.periods import ALL_PERIODS
from haulbook.operators.rows import aliased

BOTH = "both"
OPERATORS = ("a", "b", BOTH)
TOTAL = "TOTAL"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by_keys(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` per key, keeping their column names and replacing null sums with 0."""
    return df.groupBy(*keys).agg(
        *aliased(**{m: f"coalesce(sum({m}), 0)" for m in measures})
    )


def merge_measures(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Combine measures by key, equivalent to a full outer join of sums but with a single shuffle."""
    unioned = union_by_name(dfs)
    return sum_by_keys(
        unioned, keys, [name for name in unioned.columns if name not in keys]
    )


def create_key_scaffold(spark: SparkSession, **dimensions: Sequence[str]) -> DataFrame:
    """Build all key combinations for ``merge_measures``, so reports include keys with no data."""
    df = spark.sql("SELECT 1")
    for name, options in dimensions.items():
        df = explode_options(df, name, options)
    return df.select(*dimensions)


def explode_options(
    df: DataFrame, output_col: str, options: Sequence[str]
) -> DataFrame:
    """Repeat every row once per option, storing the option in ``output_col``."""
    return df.withColumn(output_col, F.explode(F.lit(list(options))))


def explode_periods(df: DataFrame) -> DataFrame:
    """Replace ``day`` with ``period``, emitting each row for its day, its month and 'all'."""
    periods = F.expr(f"explode(array(day, left(day, 7), '{ALL_PERIODS}'))")
    return (
        df.withColumn("day", F.expr("string(day)"))
        .withColumn("period", periods)
        .drop("day")
    )


def explode_month_and_all(df: DataFrame) -> DataFrame:
    """Replace ``month_key`` with ``period``, emitting each row for its month and for 'all'."""
    return df.withColumn(
        "period", F.explode(F.array("month_key", F.lit(ALL_PERIODS)))
    ).drop("month_key")


def explode_operator_and_both(df: DataFrame) -> DataFrame:
    """Emit each row once for its own operator and once for 'both'."""
    return df.withColumn("operator", F.explode(F.array("operator", F.lit(BOTH))))


def explode_detail_and_total(
    df: DataFrame, column: str, label: str = TOTAL
) -> DataFrame:
    """Emit each row once as a detail row and once, with ``is_total`` set, under the total label."""
    exploded = df.withColumn("is_total", F.expr("explode(array(false, true))"))
    return exploded.withColumn(
        column, F.when(F.col("is_total"), label).otherwise(F.col(column))
    )


def with_group_aggregate(
    df: DataFrame, keys: Sequence[str], **agg_exprs: str
) -> DataFrame:
    """Add aggregates over ``keys`` to every row, without shuffling a whole group to one task.

    The keys must be periods or fixed labels such as operators. Their cardinality is bounded by the
    date range, which makes the broadcast safe at any scale.
    """
    aggregates = df.groupBy(*keys).agg(*aliased(**agg_exprs))
    return df.join(F.broadcast(aggregates), list(keys))


def first_seen_depth(
    entity_keys: Sequence[str], levels: Sequence[str], tie_breakers: Sequence[str] = ()
) -> Column:
    """Return the coarsest hierarchy level at which a row is the first occurrence of its entity.

    Depth 0 is the grand total and depth n groups by the first n levels. Counting rows with depth
    at most n gives each such group's distinct entity count, so one pass turns the distinct counts
    of all levels into sums. The input must be pre-aggregated to a few rows per entity, uniquely
    ordered by ``levels`` and ``tie_breakers`` so the result is deterministic across task retries.
    """
    window = Window.partitionBy(*entity_keys).orderBy(*levels, *tie_breakers)
    depth = F.when(F.row_number().over(window) == 1, 0)
    for position, level in enumerate(levels, start=1):
        depth = depth.when(
            ~F.lag(level).over(window).eqNullSafe(F.col(level)), position
        )
    return depth.otherwise(len(levels) + 1)
